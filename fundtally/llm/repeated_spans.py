"""Remove long substrings that already occur earlier in the corpus, using suffix sorting.

A suffix array of the whole corpus would be many times its size, so suffixes are partitioned by the anchors
of their windows into buckets that can be sorted independently; `anchors` defines both terms.

1. A suffix with a unique anchor is alone in its bucket and cannot be a duplicate. The remaining candidates
   form runs, each of which is shuffled as one *fragment* of text.
2. Fragments are extracted from the texts and deduplicated, keeping the earliest.
3. Fragments with very common anchors, which would skew their buckets, are rebucketed by longer anchors.
4. Tasks sort the buckets with a difference cover. The earliest of equal neighbours is a first occurrence.
5. All other suffixes from step 2 are duplicates, and their windows are removed.

Hashes only determine a suffix's bucket. Removal is decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.anchors import (
    ANCHOR_CHUNK_BYTES,
    COMMON,
    compute_anchor_runs,
    sort_by_corpus_order,
    find_candidate_runs,
)
from fundtally.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    chunk_by_bytes,
    flatten_bytes,
    find_true_runs,
    concat_ranges,
    rebatch_by_key,
)
from fundtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    doc_sort_key,
    clean_text,
)
from fundtally.llm.difference_cover import MIN_DEPTH, SuffixSorter
from fundtally.llm.tasks import Workspace
from fundtally.operators.keyed import attach, inner_join
from fundtally.session import materialize

# Small buckets are sorted together in batches of up to roughly this many bytes of text.
_SORT_BATCH_BYTES = 1 << 18
_FRAGMENT_SCHEMA = "doc_id long, digest long, start long, content binary, bucket long"


def _extract_fragments(
    texts_df: DataFrame, candidates_df: DataFrame, length: int
) -> DataFrame:
    def to_fragment(run: Column) -> Column:
        content = F.substring("content", run["start"] + 1, run["count"] + length - 1)
        return run.dropFields("count").withField("content", content)

    return inner_join(texts_df, candidates_df, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, F.inline(F.transform("runs", to_fragment))
    )


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(doc_sort_key().alias("document"), "start")).alias("place")
    deduplicated_df = fragments_df.groupBy("bucket", "content").agg(earliest)
    return deduplicated_df.select(
        "place.document.doc_id",
        "place.document.digest",
        "place.start",
        "content",
        "bucket",
    )


def _split_at_anchors(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    row_indices, starts, counts, anchors = compute_anchor_runs(
        batch["content"], length, anchor_length
    )
    (data, bounds), sizes = flatten_bytes(batch["content"]), counts + length - 1
    content = binary_array(
        data[concat_ranges(bounds[row_indices] + starts, sizes)],
        lengths_to_bounds(sizes),
    )
    position_columns = [
        *batch.select(DOC_KEY_COLUMNS).take(row_indices).columns,
        batch["start"].to_numpy()[row_indices] + starts,
    ]
    return pa.record_batch(
        [*position_columns, content, anchors],
        names=[*DOC_KEY_COLUMNS, "start", "content", "bucket"],
    )


def _rebucket_fragments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split fragments so each has one anchor of `anchor_length` as its new bucket, and drop the many resulting duplicates."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["content"], _SORT_BATCH_BYTES)
    ):
        rows = sort_by_corpus_order(rows)
        slices = chunk_by_bytes(rows["content"], ANCHOR_CHUNK_BYTES)
        fragments = pa.concat_batches(
            [
                _split_at_anchors(rows[row_slice], length, anchor_length)
                for row_slice in slices
            ]
        )
        yield fragments.take(
            np.unique(
                fragments["content"].dictionary_encode().indices, return_index=True
            )[1]
        )


def _split_skewed_buckets(
    workspace: Workspace, common_df: DataFrame, length: int, limit: int
) -> DataFrame:
    """Rebucket fragments by a longer anchor, then by the full window for buckets that still exceed `limit`."""

    def rebucket(fragments_df: DataFrame, anchor_length: int) -> DataFrame:
        rebucket_batches = partial(
            _rebucket_fragments, length=length, anchor_length=anchor_length
        )
        return _deduplicate_fragments(
            fragments_df.mapInArrow(rebucket_batches, _FRAGMENT_SCHEMA)
        )

    rebucketed_df = workspace.table(rebucket(common_df, length * 4 // 5))
    skewed_buckets_df = workspace.narrow_table(
        rebucketed_df.groupBy("bucket")
        .count()
        .filter(F.col("count") > limit)
        .select("bucket")
    )
    windows_df = rebucket(
        rebucketed_df.join(skewed_buckets_df, "bucket", "left_semi"), length
    )
    return rebucketed_df.join(skewed_buckets_df, "bucket", "left_anti").unionByName(
        windows_df
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes whose window does not occur earlier in the corpus."""
    for batch in rebatch_by_key(batches, "bucket", "content", _SORT_BATCH_BYTES):
        batch = sort_by_corpus_order(batch)
        data, bounds = flatten_bytes(batch["content"])
        counts = np.diff(bounds) - length + 1
        suffix_bounds = lengths_to_bounds(counts)
        is_first_occurrence = np.ones(suffix_bounds[-1], bool)
        for order, duplicates in SuffixSorter(data, length).sorted_buckets(
            concat_ranges(bounds[:-1], counts)
        ):
            is_first_occurrence[order[duplicates]] = False

        run_starts, run_ends = find_true_runs(is_first_occurrence, suffix_bounds)
        row_indices = np.searchsorted(suffix_bounds, run_starts, "right") - 1
        starts = (
            batch["start"].to_numpy()[row_indices]
            + run_starts
            - suffix_bounds[row_indices]
        )
        doc_keys = batch.select(DOC_KEY_COLUMNS).take(row_indices)
        yield pa.record_batch(
            [*doc_keys.columns, starts, run_ends - run_starts],
            names=[*DOC_KEY_COLUMNS, "start", "count"],
        )


def _flatten_run_boundaries(runs: Column) -> Column:
    return F.flatten(
        F.transform(
            runs, lambda run: F.array(run["start"], run["start"] + run["count"])
        )
    )


def _boundaries_to_spans(boundaries: np.ndarray, length: int) -> list[dict]:
    """Convert the boundaries of candidate and first-occurrence runs to the byte spans covered by duplicate suffixes.

    First occurrences are a subset of the candidates, so the duplicate runs are delimited by exactly the
    boundaries that occur an odd number of times.
    """
    positions, counts = np.unique(boundaries, return_counts=True)
    positions = positions[counts % 2 == 1]
    if not len(positions):
        return []
    starts, ends = positions[0::2], positions[1::2] + length - 1
    has_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    return [
        {"start": start, "end": end}
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def find_repeated_spans(
    documents: DataFrame, length: int = 100, bucket_fragments: int = 2_000
) -> DataFrame:
    """Return the DOC_KEY_COLUMNS and `spans` of each document that `remove_repeated_spans` shortens."""
    if length < MIN_DEPTH:
        raise ValueError(f"Repeats must be at least {MIN_DEPTH} bytes long.")

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def compute_spans(boundaries: pa.Array) -> pa.Array:
        spans = [
            _boundaries_to_spans(doc_boundaries.values.to_numpy(), length)
            for doc_boundaries in boundaries
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    texts_df = documents.select(
        *doc_key_columns(), clean_text().cast("binary").alias("content")
    )
    with Workspace(documents.sparkSession, "repeated-spans") as workspace:
        candidates_df = workspace.narrow_table(find_candidate_runs(texts_df, length))
        fragments_df = workspace.table(
            _deduplicate_fragments(_extract_fragments(texts_df, candidates_df, length))
        )
        is_common = F.col("bucket") == COMMON
        first_occurrences_df = (
            fragments_df.filter(~is_common)
            .unionByName(
                _split_skewed_buckets(
                    workspace, fragments_df.filter(is_common), length, bucket_fragments
                )
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_first_occurrences, length=length),
                "doc_id long, digest long, start long, count long",
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.collect_list(F.struct("start", "count")).alias("originals"))
        )
        boundaries = F.concat(
            _flatten_run_boundaries(F.col("runs")),
            _flatten_run_boundaries(F.coalesce("originals", F.array())),
        )
        spans_df = attach(candidates_df, first_occurrences_df, DOC_KEY_COLUMNS).select(
            *DOC_KEY_COLUMNS, compute_spans(boundaries).alias("spans")
        )
        spans_df = materialize(spans_df)
    return spans_df.filter(F.size("spans") > 0)


def _delete_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(contents)
    row_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    sizes = flat_spans.field("end").to_numpy() - starts
    keep_mask = np.ones(len(data), bool)
    for start, size in zip((bounds[row_indices] + starts).tolist(), sizes.tolist()):
        keep_mask[start : start + size] = False
    removed_bytes = np.bincount(row_indices, sizes, len(contents)).astype(np.int64)
    return binary_array(data[keep_mask], bounds - lengths_to_bounds(removed_bytes))


def remove_repeated_spans(
    documents: DataFrame, length: int = 100, bucket_fragments: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Earlier means in a preceding document, or at a lower offset in the same one. Substrings are matched against
    the original input, may overlap, and never span two documents. Buckets with more than `bucket_fragments`
    fragments are split, which does not affect the result.

    Returns each row's `doc_id`, its UTF-8 size `n_bytes`, the removed `spans` as zero-based, end-exclusive byte
    offsets, and the `kept` bytes, which may contain partial characters. Nothing is removed from texts shorter
    than `length`, including null or empty ones. Rows with the same id and text are treated as one document
    and get the same result.
    """
    texts_df = documents.select(
        *doc_key_columns(), clean_text().cast("binary").alias("content")
    )
    with_spans_df = attach(
        texts_df,
        find_repeated_spans(documents, length, bucket_fragments),
        DOC_KEY_COLUMNS,
    )
    with_spans_df = with_spans_df.withColumn("spans", F.coalesce("spans", F.array()))
    remaining_content = F.arrow_udf(_delete_spans, "binary")("content", "spans")
    return with_spans_df.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        remaining_content.alias("kept"),
    )
