"""Find candidate duplicate suffixes in a corpus and assign each to the bucket it must be sorted in for verification.

A suffix's *window* is its first `length` bytes, and its *anchor* (minimizer) is the substring of that window
with the smallest hash. Equal windows have equal anchors, so a suffix with a unique anchor has no duplicate.
Adjacent suffixes usually share an anchor, so only one hash is shuffled for each such *run* of suffixes.

An anchor's bucket id is derived from the location of one of its occurrences. The runs of a duplicated passage
therefore get the same bucket and are merged into one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import (
    SliceHasher,
    chunk_by_bytes,
    flatten_bytes,
    list_array,
    rebatch,
    splitmix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    struct_array,
)
from fundtally.llm.corpus import DOC_KEY_COLUMNS

# Bucket for all anchors that occur more than _RARE times.
COMMON = 0
_RARE = 32
# Every other bucket holds the duplicates of one document block of this size. Runs are not merged across blocks.
_STRETCH_BYTES = 1 << 14

ANCHOR_CHUNK_BYTES = 1 << 15
# Bytes of text per shard. Each shard's anchors are matched in memory.
_SHARD_BYTES = 1 << 22
# Longer texts are processed in slices that overlap by one window.
_SLICE_BYTES = 1 << 20
_RUNS_AT_A_TIME = 1 << 17
_PLACE_BITS = np.uint64(0xFFFFFFFF)

# A run's `key` holds its anchor hash at first, and is later replaced by its bucket id.
_RUN = pa.schema(
    dict(
        doc_id=pa.int64(),
        digest=pa.int64(),
        start=pa.int32(),
        count=pa.int32(),
        key=pa.int64(),
    )
)
# One row per run, so the shuffle size per run is independent of the number of shards.
_ADDRESSED = "doc_id long, digest long, start int, count int, key long, shard long"

Batches = Iterator[pa.RecordBatch]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def compute_anchor_runs(texts: pa.Array, length: int, anchor_length: int) -> np.ndarray:
    """Find runs of suffixes that share an anchor, as four array rows: text index, start, count and anchor hash."""
    results = [np.empty((4, 0), np.int64)]
    for chunk in chunk_by_bytes(texts, ANCHOR_CHUNK_BYTES):
        data, bounds = flatten_bytes(texts[chunk])
        long_enough = np.diff(bounds) >= length
        if not long_enough.any():
            continue
        hashes = SliceHasher(data).rolling(anchor_length)
        hashes_with_position = (hashes & ~_PLACE_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(hashes_with_position, length - anchor_length + 1)
        is_edge = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        is_edge[bounds[:-1][long_enough]] = is_edge[
            bounds[1:][long_enough] - length + 1
        ] = True
        edges = np.flatnonzero(is_edge)
        text_indices = np.searchsorted(bounds, edges[:-1], "right") - 1
        anchors = splitmix64(hashes[minimizers[edges[:-1]] & _PLACE_BITS]).view(
            np.int64
        )
        runs = np.array(
            [
                chunk.start + text_indices,
                edges[:-1] - bounds[text_indices],
                np.diff(edges),
                anchors,
            ]
        )
        results.append(runs[:, edges[:-1] + length <= bounds[text_indices + 1]])
    return np.hstack(results)


def sort_by_corpus_order(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows by document key, null ids last, and then by `start` offset."""
    return rows.take(
        pc.sort_indices(
            rows, [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
    )


def _assign_shards(
    runs: pa.RecordBatch, shard_keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    return runs.append_column("shard", pa.array(shard_keys % num_shards))


def _read_shard_runs(shard: Batches) -> Batches:
    return (
        pa.record_batch(runs.columns[:-1], schema=_RUN)
        for runs in rebatch(shard, _RUNS_AT_A_TIME)
    )


def _replace_keys(runs: pa.RecordBatch, keys: np.ndarray | int) -> pa.RecordBatch:
    return runs.drop_columns("key").append_column(
        "key", pa.array(np.full(len(runs), keys))
    )


def _hash_document_keys(runs: pa.RecordBatch) -> np.ndarray:
    return (
        splitmix64(runs["doc_id"].fill_null(0).to_numpy().view(np.uint64)).view(
            np.int64
        )
        + runs["digest"].to_numpy()
    )


def _is_document_start(rows: pa.RecordBatch) -> np.ndarray:
    """Return a mask of each document's first row. Rows must be sorted by document."""
    is_start = np.zeros(len(rows) + 1, bool)
    for column in (
        rows["doc_id"].is_null(),
        rows["doc_id"].fill_null(0),
        rows["digest"],
    ):
        is_start[run_bounds(np.asarray(column))] = True
    return is_start[:-1]


def _is_surplus(anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the runs in excess of the `_RARE + 1` needed to classify their anchor as common."""
    order = np.argsort(anchors)
    surplus = np.empty(len(anchors), bool)
    surplus[order] = concat_ranges(0, np.diff(run_bounds(anchors[order]))) > _RARE
    return surplus


def _iter_runs_by_slice(contents: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield anchor runs for the first slices of all texts, then for each remaining slice. Runs never span slices."""
    width = _SLICE_BYTES + length - 1
    yield compute_anchor_runs(pc.binary_slice(contents, 0, width), length, length // 3)
    sizes = pc.binary_length(contents).to_numpy()
    for text_index in np.flatnonzero(sizes > width).tolist():
        for start in range(_SLICE_BYTES, sizes[text_index] - length + 1, _SLICE_BYTES):
            text_slice = pc.binary_slice(
                contents[text_index : text_index + 1], start, start + width
            )
            yield compute_anchor_runs(text_slice, length, length // 3) + [
                [text_index],
                [start],
                [0],
                [0],
            ]


def _shard_by_anchor(texts: pa.RecordBatch, length: int, num_shards: int) -> Batches:
    """Shard runs by anchor hash. Surplus runs are already in the COMMON bucket, so they can go to any shard."""
    texts = texts.filter(_is_document_start(texts))
    for text_indices, starts, counts, anchors in _iter_runs_by_slice(
        texts["content"], length
    ):
        surplus = _is_surplus(anchors)
        doc_keys = texts.select(DOC_KEY_COLUMNS).take(text_indices)
        runs = pa.record_batch(
            [*doc_keys.columns, starts, counts, np.where(surplus, COMMON, anchors)],
            schema=_RUN,
        )
        yield _assign_shards(
            runs, np.where(surplus, _hash_document_keys(runs), anchors), num_shards
        )


def _assign_buckets(shard: Batches) -> Batches:
    """Bucket a shard's runs, dropping those with a unique anchor. Buffers a bounded number of runs per anchor."""
    runs = pa.RecordBatch.from_pylist([], _RUN)
    for batch in _read_shard_runs(shard):
        runs = pa.concat_batches([runs, batch])
        anchors = runs["key"].to_numpy()
        is_common = _is_surplus(anchors) | (anchors == COMMON)
        yield _replace_keys(runs.filter(is_common), COMMON)
        runs = runs.filter(~is_common)

    runs = runs.take(np.argsort(runs["key"].to_numpy()))
    bounds = run_bounds(runs["key"].to_numpy())
    anchor_ids = segment_ids(bounds)
    # Any occurrence can represent the anchor, as long as adjacent anchors tend to pick the same block.
    block_ids = np.minimum.reduceat(
        _hash_document_keys(runs) + runs["start"].to_numpy() // _STRETCH_BYTES,
        bounds[:-1],
    )
    occurrences = np.diff(bounds)[anchor_ids]
    yield _replace_keys(
        runs, np.where(occurrences > _RARE, COMMON, 2 * block_ids[anchor_ids] + 1)
    ).filter(occurrences > 1)


def _merge_adjacent_runs(shard: Batches) -> Batches:
    """Merge contiguous runs that share a bucket, and yield one row per document."""
    runs = pa.RecordBatch.from_pylist([], _RUN)
    for batch in _read_shard_runs(shard):
        runs = sort_by_corpus_order(pa.concat_batches([runs, batch]))
        runs = runs.filter(
            _is_document_start(runs) | (np.diff(runs["start"], prepend=-1) != 0)
        )

    starts, counts, buckets = (
        runs[name].to_numpy() for name in ("start", "count", "key")
    )
    is_doc_start = _is_document_start(runs)
    block_ids = starts // _STRETCH_BYTES
    is_contiguous = (starts == np.roll(starts + counts, 1)) & (
        block_ids == np.roll(block_ids, 1)
    )
    first_indices = np.flatnonzero(
        is_doc_start | ~is_contiguous | (buckets != np.roll(buckets, 1))
    )
    counts = np.add.reduceat(counts, first_indices, dtype=np.int32)
    merged_runs = struct_array(
        start=starts[first_indices], count=counts, bucket=buckets[first_indices]
    )
    runs_per_document = list_array(
        merged_runs, np.flatnonzero(np.append(is_doc_start[first_indices], True))
    )
    yield runs.select(DOC_KEY_COLUMNS).filter(is_doc_start).append_column(
        "runs", runs_per_document
    )


def find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's `runs` of candidate duplicate suffixes of `content`, each with its `bucket`.

    Documents without candidates are omitted.
    """
    (total_bytes,) = texts.agg(F.sum(F.length("content"))).first()
    num_shards = 1 + (total_bytes or 0) // _SHARD_BYTES

    def emit_anchor_runs(batches: Batches) -> Batches:
        return (
            runs
            for batch in batches
            for runs in _shard_by_anchor(batch, length, num_shards)
        )

    def bucket_and_shard_by_document(shard: Batches) -> Batches:
        return (
            _assign_shards(runs, _hash_document_keys(runs), num_shards)
            for runs in _assign_buckets(shard)
        )

    return (
        # Sort so that a retried task produces the same batches and marks the same runs as surplus.
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(emit_anchor_runs, _ADDRESSED)
        .groupBy("shard")
        .applyInArrow(bucket_and_shard_by_document, _ADDRESSED)
        .groupBy("shard")
        .applyInArrow(
            _merge_adjacent_runs,
            "doc_id long, digest long, runs array<struct<start: int, count: int, bucket: long>>",
        )
    )
