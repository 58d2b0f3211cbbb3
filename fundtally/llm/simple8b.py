"""Simple-8b integer compression (Anh and Moffat, 2010): pack as many ids as fit into each 64-bit word.

The top four bits of a word select the layout of its 60-bit payload. No word spans two blocks of ids, so
any range of blocks can be decoded from the offsets alone. An id that would widen every slot in a word can be
escaped: it is replaced by an escape marker and stored in a separate array.
"""

from dataclasses import dataclass

import numpy as np

from fundtally.llm.arrays import lengths_to_bounds

# Ids per word and bits per id for each selector. Width 0 encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1200
_SAMPLE_IDS = 8 * BLOCK_IDS
_OVERFLOW_WIDTH = 255


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids. Block b's words start at `word_offsets[b]` and its escaped ids at `escape_offsets[b]`."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray
    escape_mark: int

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in the range [start, end), unpacking only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> 60).astype(np.uint8)
        id_offsets = lengths_to_bounds(COUNTS[selectors])
        ids = np.zeros(id_offsets[-1], np.uint64)
        for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
            mask = selectors == selector
            width = int(WIDTHS[selector])
            payloads = words[mask]
            starts = id_offsets[:-1][mask]
            for slot in range(COUNTS[selector]):
                ids[starts + slot] = (payloads >> (slot * width)) & ((1 << width) - 1)
        ids[ids == self.escape_mark] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids from there without crossing a block boundary."""
    widths = np.full(
        -(-len(values) // BLOCK_IDS) * BLOCK_IDS, _OVERFLOW_WIDTH, np.uint8
    )
    widths[: len(values)] = np.frexp(values)[1]
    max_widths = np.pad(
        widths.reshape(-1, BLOCK_IDS),
        ((0, 0), (0, COUNTS[0])),
        constant_values=_OVERFLOW_WIDTH,
    )
    selectors = np.full((len(max_widths), BLOCK_IDS), 15, np.uint8)
    for selector in range(14, -1, -1):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= int(WIDTHS[selector])
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word under greedy packing, vectorized across blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    block_ends = np.minimum(positions + BLOCK_IDS, len(selectors))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )
    return np.flatnonzero(is_word_start)


def _pack(ids: np.ndarray, escape_mark: int) -> PackedIds:
    escape_positions = np.flatnonzero(ids >= escape_mark)
    values = np.minimum(ids, np.uint64(escape_mark))
    selectors = _choose_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        mask = selectors == selector
        width = int(WIDTHS[selector])
        payloads, positions = words[mask], starts[mask]
        for slot in range(COUNTS[selector]):
            payloads |= values[positions + slot] << (slot * width)
        words[mask] = payloads
    block_bounds = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    escapes = ids[escape_positions].astype(np.min_scalar_type(int(ids.max(initial=0))))
    return PackedIds(
        words,
        np.searchsorted(starts, block_bounds),
        escapes,
        np.searchsorted(escape_positions, block_bounds),
        escape_mark,
    )


def pack(ids: np.ndarray) -> PackedIds:
    """Pack unsigned ids of up to 64 bits, using the escape threshold that best compresses the first blocks."""

    def measure_sample_bytes(escape_mark: int) -> int:
        packed_sample = _pack(ids[:_SAMPLE_IDS], escape_mark)
        return packed_sample.words.nbytes + packed_sample.escapes.nbytes

    return _pack(
        ids,
        min(((1 << width) - 1 for width in (60, 20, 15, 12)), key=measure_sample_bytes),
    )
