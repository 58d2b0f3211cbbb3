"""Test exact deduplication against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from fundtally.llm import exact_dedup
from fundtally.llm.corpus import read_table
from fundtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    write_corpus,
)

COMMON_PREFIX = "the same opening words in every one of these texts "
ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, "a much copied" + " " * (i % 7) + "text") for i in range(300)],
    *[(300 + i, COMMON_PREFIX + generate_text(i % 40, 5)) for i in range(100)],
    (500, "a b\x0bc\x0cd\r"),
    (501, "abcd"),
    (502, "ABCD"),
    (503, "ab cd"),
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    return Counter(
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_groups_duplicates_across_partitions_and_batches(spark, in_small_parts):
    actual_df = find_exact_duplicates(documents(spark, ROWS), prefer_longest=True).drop(
        "digest"
    )
    assert Counter(map(tuple, actual_df.collect())) == reference_duplicate_groups(ROWS)


def test_dedup_keeps_one_row_with_smallest_id_and_preserves_columns(spark):
    df = documents(
        spark,
        [
            (2, "x  y"),
            (1, "xy"),
            (1, "xy"),
            (None, "xy"),
            (None, "z"),
            (None, "z"),
            (1, None),
        ],
    )
    deduplicated_df = drop_exact_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns and set(rows) <= set(df.collect())
    assert Counter(row[:2] for row in rows) == Counter(
        [(1, "xy"), (None, "z"), (1, None)]
    )


def test_dedup_join_shuffles_each_side_once(spark, tmp_path, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_exact_duplicates(
        read_table(spark, write_corpus(tmp_path, [(1, "x"), (2, "x")]), "documents")
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key") == 2


def test_large_duplicate_group_is_split_across_partitions(spark, in_small_parts):
    duplicates_df = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.lit("the same").alias("text")
    )
    sorted_df = exact_dedup._sort_by_content(duplicates_df, " ", prefer_longest=True)
    assert (
        max(
            size
            for _, size in sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1_600
    )
