"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A text is split into chunks wherever a rolling hash of the last few bytes falls into a trigger range, which happens
once per block size on average. Each chunk is hashed to one character, so an edit changes only the characters of the
chunks it touches. The fingerprint format is `block size:signature:signature at twice the block size`.

A repeated word or line has few distinct hashes, which trigger either on every repetition or never. To handle this,
a hash is ignored if it already occurred within the last block, and a span of more than four blocks without a cut
point is split at its local minimum hashes. The block size is the smallest power of two that yields at most 64
chunks, so a signature is never truncated and covers its text evenly.

`fingerprint` and `fingerprint_similarity` are column expressions, and neither requires a shuffle.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import SliceHasher, lengths_to_bounds, flatten_bytes
from fundtally.llm.corpus import doc_id
from fundtally.llm.tasks import make_text_udf

WINDOW = 7
MAX_PIECES = 64
_SMALLEST_BLOCK = 2
_LONGEST_PIECE_BLOCKS = 4
_BYTES_AT_A_TIME = 1 << 21
_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)


class _LazyRollingHashes:
    """Rolling hashes of a text, recomputed per slice because storing them would take eight times the text's memory."""

    def __init__(self, content: np.ndarray):
        self._content = content[:-1]

    def __len__(self) -> int:
        return max(0, len(self._content) - WINDOW + 1)

    def __getitem__(self, positions: slice) -> np.ndarray:
        return SliceHasher(
            self._content[positions.start : positions.stop + WINDOW - 1]
        ).rolling(WINDOW)


def _iter_trigger_positions(
    hashes: np.ndarray | _LazyRollingHashes, block_size: int
) -> Iterator[int]:
    """Yield the positions of hashes in the block size's trigger range, skipping those seen within the last block."""
    for start in range(0, len(hashes), _BYTES_AT_A_TIME):
        offset = max(0, start - block_size)
        batch = hashes[offset : start + _BYTES_AT_A_TIME]
        hits = np.flatnonzero(batch < (1 << 64) // block_size)
        hits = hits[batch[hits].argsort(kind="stable")]
        is_new = hits >= start - offset
        is_new[1:] &= (batch[hits[1:]] != batch[hits[:-1]]) | (
            hits[1:] - hits[:-1] > block_size
        )
        yield from (offset + np.sort(hits[is_new])).tolist()


def _find_cut_points(
    hashes: np.ndarray | _LazyRollingHashes, block_size: int
) -> list[int]:
    """Return the sorted hash positions at which a text is split for the given block size."""
    cuts = []
    for cut, end in pairwise(
        [-1, *_iter_trigger_positions(hashes, block_size), len(hashes)]
    ):
        if end - cut > _LONGEST_PIECE_BLOCKS * block_size:
            # The minimum hash has the same offset in every repetition, so these chunks resynchronize after an edit.
            while end - cut > 2 * block_size:
                cut += block_size + int(
                    hashes[cut + block_size : cut + 2 * block_size].argmin()
                )
                cuts.append(cut)
        cuts.append(end)
    return cuts[:-1]


def _select_block_size(
    hashes: np.ndarray | _LazyRollingHashes,
) -> tuple[int, list[int]]:
    """Return the smallest block size that yields fewer than MAX_PIECES cut points, along with those cut points."""
    block_size = _SMALLEST_BLOCK
    while MAX_PIECES * _LONGEST_PIECE_BLOCKS * block_size <= len(hashes):
        block_size *= 2
    while len(cuts := _find_cut_points(hashes, block_size)) >= MAX_PIECES:
        block_size *= 2
    return block_size, cuts


def _piecewise_hashes(texts: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    if fits_in_batch := len(data) <= _BYTES_AT_A_TIME:
        hasher = SliceHasher(data)
        rolling_hashes = hasher.rolling(WINDOW)
    block_sizes, starts, ends = [], [], []
    for start, end in pairwise(bounds.tolist()):
        hashes = (
            rolling_hashes[start : max(start, end - WINDOW)]
            if fits_in_batch
            else _LazyRollingHashes(data[start:end])
        )
        block_size, fine_cuts = _select_block_size(hashes)
        block_sizes.append(block_size)
        for cuts in (fine_cuts, _find_cut_points(hashes, 2 * block_size)):
            chunk_bounds = (
                [start, *(start + WINDOW + cut for cut in cuts), end]
                if end > start
                else []
            )
            starts.append(chunk_bounds[:-1])
            ends.extend(chunk_bounds[1:])

    spans = np.array([[start for offsets in starts for start in offsets], ends], int)
    if fits_in_batch:
        chunk_hashes = hasher.of(*spans)
    else:
        chunk_hashes = np.concatenate(
            [
                SliceHasher(data[start:end]).of([0], [end - start])
                for start, end in spans.T
            ]
        )
    encoded = _ALPHABET[chunk_hashes >> 58].tobytes().decode()
    signatures = [
        encoded[start:end]
        for start, end in pairwise(
            lengths_to_bounds([len(offsets) for offsets in starts]).tolist()
        )
    ]
    parts = zip(block_sizes, signatures[0::2], signatures[1::2])
    return pa.array([f"{size}:{fine}:{coarse}" for size, fine, coarse in parts])


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a full text. Equal texts have equal fingerprints; null or empty text yields `2::`."""
    content = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return make_text_udf(_piecewise_hashes, "string", 1 << 16)(content)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    For each shared block size, the similarity is one minus the signatures' edit distance divided by the length of
    the longer one. The maximum is returned. Equal fingerprints score 1, and those with no shared block size score 0.
    """

    def similarity(left_part: int, right_part: int) -> Column:
        sig_a, sig_b = (
            F.split_part(fp, F.lit(":"), F.lit(part))
            for fp, part in ((left, left_part), (right, right_part))
        )
        return 1 - F.levenshtein(sig_a, sig_b) / F.greatest(
            F.length(sig_a), F.length(sig_b), F.lit(1)
        )

    left_size, right_size = (
        F.substring_index(fp, ":", 1).cast("long") for fp in (left, right)
    )
    return (
        F.when(left_size == right_size, F.greatest(similarity(2, 2), similarity(3, 3)))
        .when(2 * left_size == right_size, similarity(3, 2))
        .when(left_size == 2 * right_size, similarity(2, 3))
        .when(left_size != right_size, 0.0)
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of each row. Null or empty text has the fingerprint `2::`.

    Null ids and duplicate rows get no special handling, and longer texts use larger chunks. Other columns
    are ignored, and empty input produces an empty result.
    """
    return documents.select(doc_id(), fingerprint(F.col("text")).alias("fingerprint"))


def compare_versions(
    rows: DataFrame, original_col: str, versions: dict[str, str]
) -> DataFrame:
    """Compare other versions of each row's text with the original by fingerprint similarity.

    Adds the `fingerprint` of `original_col`, plus the columns `<name>_fingerprint` and `near_<name>` for each
    name and text column in `versions`. Existing columns with these names are overwritten.
    """
    text_cols = {"fingerprint": original_col} | {
        f"{name}_fingerprint": column for name, column in versions.items()
    }
    rows = rows.withColumns(
        {name: fingerprint(F.col(column)) for name, column in text_cols.items()}
    )
    original_fp = F.col("fingerprint")
    return rows.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                original_fp, F.col(f"{name}_fingerprint")
            )
            for name in versions
        }
    )
