"""Represent texts as multisets of word shingles and compute their exact overlap."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fundtally.llm.arrays import (
    GOLDEN_RATIO_64,
    SliceHasher,
    lengths_to_bounds,
    chunk_by_bytes,
    segment_ids,
    concat_ranges,
)
from fundtally.llm.words import WordMetrics, TokenizedTexts

_COLUMNS_AT_A_TIME = 4_096
_SHINGLES_AT_A_TIME = 1 << 17


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in word order and the number of shingles per text."""
    words = WordMetrics(texts.to_pylist(), TokenizedTexts.hashes)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    widths = np.repeat(np.minimum(word_counts, width).astype(np.int16), shingle_counts)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SHINGLES_AT_A_TIME):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_A_TIME)
        word_hashes = words.figures[starts[chunk_start] : starts[chunk][-1] + width]
        offsets = starts[chunk] - starts[chunk_start]
        hashes[chunk] = SliceHasher(word_hashes).of(offsets, offsets + widths[chunk])
    return hashes, shingle_counts


class Shingles:
    """The 64-bit hashes of every `width` consecutive words of each text, sorted within the text.

    A text with fewer words has a single shingle containing all of them. A text with no words has no shingles.
    """

    def __init__(self, texts: pa.Array, width: int):
        hashed_chunks = (
            _hash_shingles(texts[chunk], width) for chunk in chunk_by_bytes(texts)
        )
        self.hashes, self.sizes = map(np.concatenate, zip(*hashed_chunks))
        self.bounds = lengths_to_bounds(self.sizes)
        for start, end in pairwise(self.bounds.tolist()):
            self.hashes[start:end].sort()
        is_run_boundary = np.ones(len(self.hashes) + 1, bool)
        is_run_boundary[1:-1] = self.hashes[1:] != self.hashes[:-1]
        is_run_boundary[self.bounds] = True
        self._runs = np.flatnonzero(is_run_boundary)

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text, their counts, and their text indices."""
        run_starts = self._runs[:-1]
        return (
            self.hashes[run_starts],
            np.diff(self._runs),
            segment_ids(self.bounds)[run_starts],
        )

    def units(self) -> np.ndarray:
        """Return the hashes salted by occurrence number, so set overlap equals the original multiset overlap."""
        return (
            self.hashes
            + concat_ranges(0, np.diff(self._runs)).view(np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)


def count_overlaps(
    elements: np.ndarray, bounds: np.ndarray, num_left: int
) -> np.ndarray:
    """Return the intersection size of each of the first `num_left` sets with each of the remaining sets."""
    set_ids = segment_ids(bounds)
    split = bounds[num_left]
    distinct, element_ids = np.unique(elements, return_inverse=True)
    in_left, in_right = (
        np.bincount(side, minlength=len(distinct)) > 0
        for side in (element_ids[:split], element_ids[split:])
    )
    in_both = in_left & in_right
    set_ids = set_ids[in_both[element_ids]]
    column_ids = (np.cumsum(in_both) - 1)[element_ids[in_both[element_ids]]]

    overlaps = np.zeros((num_left, len(bounds) - 1 - num_left))
    num_columns = int(in_both.sum())
    for chunk_start in range(0, num_columns, _COLUMNS_AT_A_TIME):
        in_chunk = (column_ids >= chunk_start) & (
            column_ids < chunk_start + _COLUMNS_AT_A_TIME
        )
        membership = np.zeros(
            (len(bounds) - 1, min(_COLUMNS_AT_A_TIME, num_columns - chunk_start)),
            np.float32,
        )
        membership[set_ids[in_chunk], column_ids[in_chunk] - chunk_start] = 1
        overlaps += membership[:num_left] @ membership[num_left:].T
    return overlaps
