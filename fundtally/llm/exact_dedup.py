"""Sort-based exact deduplication of documents.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal texts
adjacent, and each row is compared in full with the previous one. Hash collisions cannot cause false matches.

Rows with equal content are further sorted by priority, so the row to keep comes first in its run and a large
duplicate group is split across partitions like any other range. The first and last run of each partition
retain their content, which is then used to merge runs that cross partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    select_distinct_documents,
    clean_text,
)
from fundtally.operators.keyed import attach
from fundtally.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Every task holds the range boundaries, so partition on a short prefix and a hash instead of the full content.
_RANGE_PREFIX_BYTES = 24
_RUNS_SCHEMA = "doc_id long, digest long, text_sha256 string, run long, opens_run boolean, edge_content binary"


def _remove_characters(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _sort_by_content(
    documents: DataFrame, ignored_chars: str, prefer_longest: bool
) -> DataFrame:
    rows = documents.select(
        *doc_key_columns(),
        _remove_characters(clean_text(), ignored_chars).cast("binary").alias("content"),
        (-F.length(clean_text()) if prefer_longest else F.lit(0)).alias("demerit"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    range_keys = [F.substring("content", 1, _RANGE_PREFIX_BYTES), "text_sha256"]
    priority_keys = ["demerit", F.asc_nulls_last("doc_id"), "digest"]
    # The input partition id acts as a salt, so even fully identical rows can be split across partitions.
    partitioned = rows.repartitionByRange(*range_keys, *priority_keys, "origin")
    return partitioned.sortWithinPartitions(
        *range_keys, "content", *priority_keys
    ).select(*DOC_KEY_COLUMNS, "text_sha256", "content")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign ascending ids to runs of equal content. Emit an extra row with the content of the first and last run."""

    def build_batch(
        rows: pa.RecordBatch, run_ids, is_run_start, content: pa.Array
    ) -> pa.RecordBatch:
        passthrough = {name: rows[name] for name in (*DOC_KEY_COLUMNS, "text_sha256")}
        return pa.record_batch(
            {
                **passthrough,
                "run": run_ids,
                "opens_run": is_run_start,
                "edge_content": content,
            }
        )

    last_run_id = TaskContext.get().partitionId() << 36
    last_row = None
    for batch in batches:
        content = batch["content"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = last_row is None or last_row["content"][0] != content[0]
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1])
        run_ids = last_run_id + np.cumsum(is_run_start)
        if last_row is None:
            yield build_batch(batch[:1], run_ids[:1], [False], content[:1])
        yield build_batch(
            batch, run_ids, is_run_start, pa.nulls(len(batch), content.type)
        )
        last_run_id = int(run_ids[-1])
        last_row = batch[-1:]
    if last_row is not None:
        yield build_batch(last_row, [last_run_id], [False], last_row["content"])


def find_exact_duplicates(
    documents: DataFrame, ignored_chars: str = WHITE_SPACE, prefer_longest: bool = False
) -> DataFrame:
    """Group documents whose texts are identical after removing `ignored_chars`.

    Returns, for each row, its `DOC_KEY_COLUMNS`, the `keep_id` of the row kept for its group, the `group_size`,
    a `kept` flag, and the `text_sha256` of its normalised text. The row with the smallest id is kept; with
    `prefer_longest`, the smallest id among the texts with the most characters.

    Null, empty and blank texts form one group. A row with a null id is kept only if no other row qualifies.
    Fully identical rows are all counted, and exactly one row per group is kept.
    Long texts are compared in full, other columns are ignored, and empty input returns an empty result.
    """
    sorted_rows = _sort_by_content(documents, ignored_chars, prefer_longest)
    numbered = materialize(sorted_rows.mapInArrow(_number_runs, _RUNS_SCHEMA))
    rows = numbered.filter(F.isnull("edge_content")).drop("edge_content")

    boundary_runs = (
        numbered.filter(F.isnotnull("edge_content"))
        .select("run", "edge_content")
        .distinct()
    )
    first_runs = boundary_runs.groupBy("edge_content").agg(F.min("run").alias("group"))
    boundary_groups = attach(boundary_runs, first_runs, ["edge_content"]).select(
        "run", "group"
    )

    first_doc_id = F.max(F.when(F.col("opens_run"), F.col("doc_id")))
    runs = rows.groupBy("run").agg(
        F.count("*").alias("size"), first_doc_id.alias("opener")
    )
    runs = runs.join(boundary_groups, "run", "left").withColumn(
        "group", F.coalesce("group", "run")
    )
    groups = runs.groupBy("group").agg(
        F.min_by("opener", "run").alias("keep_id"), F.sum("size").alias("group_size")
    )
    rows_with_groups = attach(
        rows, attach(runs.select("run", "group"), groups, ["group"]), ["run"]
    )
    is_kept = F.col("opens_run") & (F.col("run") == F.col("group"))
    return rows_with_groups.select(
        *DOC_KEY_COLUMNS, "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return select_distinct_documents(
        documents, find_exact_duplicates(documents, **options).filter("kept")
    )
