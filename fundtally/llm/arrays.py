"""NumPy and Arrow helpers for processing record batches in Spark tasks.

Ragged arrays are stored as one flat array plus offsets (`bounds`): segment i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Text is processed in chunks of about this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, flat: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with a ufunc such as add or maximum. Empty segments reduce to 0."""
    non_empty = np.diff(bounds) > 0
    result = np.zeros((len(non_empty), *flat.shape[1:]), flat.dtype)
    result[non_empty] = ufunc.reduceat(flat, bounds[:-1][non_empty])
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True values within each segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SliceHasher:
    """Computes the polynomial hash of any slice of an array of unsigned symbols in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64))
            * (symbols + np.uint64(1)),
            out=self._sums[1:],
        )
        self._undo = np.cumprod(np.full(len(symbols) + 1, _GOLDEN_RATIO_64_INVERSE))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each `symbols[start:end]`."""
        return splitmix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Return the rolling hash of every window of the given width. Only the high bits are well mixed."""
        hashes = (self._sums[width:] - self._sums[:-width]) * self._undo[:-width]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        return hashes


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and their bounds. Nulls are not supported."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def chunk_by_bytes(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_overhead: int = 0
) -> list[slice]:
    """Group whole texts into chunks of about `chunk_bytes`, counting `row_overhead` extra bytes per text."""
    starts = flatten_bytes(texts)[1][:-1] + row_overhead * np.arange(len(texts))
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(starts // chunk_bytes).tolist())
    ]


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to `batch_size` rows. The last batch absorbs the remainder, so it is smaller only if the input is."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= 2 * batch_size:
            rows = pa.concat_batches(buffer)
            yield rows[:batch_size]
            buffer = [rows[batch_size:]]
            num_rows = num_rows - batch_size
    if num_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key to about `batch_bytes` of payload, keeping each key in one batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunk_by_bytes(batch[payload], batch_bytes):
            rows = batch[chunk]
            last_group_start = int(run_bounds(rows[key].to_numpy())[-2])
            if last_group_start or (buffer and buffer[-1][key][-1] != rows[key][0]):
                yield pa.concat_batches([*buffer, rows[:last_group_start]])
                buffer = []
            buffer.append(rows[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
