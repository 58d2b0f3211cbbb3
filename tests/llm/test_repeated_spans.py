"""Test suffix sorting against Python's sort, and repeated span removal against a sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundtally.llm import anchors, difference_cover, repeated_spans
from fundtally.llm.corpus import doc_key_columns
from fundtally.llm.difference_cover import SuffixSorter
from fundtally.llm.repeated_spans import remove_repeated_spans
from fundtally.llm.tasks import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    perturb_text,
)

BOILERPLATE_LINE = "A line that very many documents have in common, word for word."


def reference_span_removal(rows, length):
    """Return the expected (doc_id, size in bytes, removed spans, remaining bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        content = (text or "").encode()
        removed = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        spans = tuple(
            map(
                tuple,
                np.flatnonzero(np.diff(removed, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist(),
            )
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            spans,
            np.frombuffer(content, np.uint8)[~removed].tobytes(),
        )
    return [results[row[:2]] for row in rows]


def assert_suffix_order_matches_python(content, depth):
    starts = np.arange(len(content) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(content, np.uint8), depth).sorted_buckets(starts)
    )
    order, repeat_flags = (np.concatenate(part).tolist() for part in zip(*buckets))
    assert order == sorted(
        starts.tolist(), key=lambda start: content[start : start + depth]
    )
    windows = [content[start : start + depth] for start in order]
    assert repeat_flags == [
        window == previous for previous, window in zip([None, *windows], windows)
    ]
    return len(buckets)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a" * 40, b"ab" * 17, b"\0" * 31, b"\xff", b"c"]), max_size=25
    ),
    st.integers(32, 110),
)
def test_sorts_suffixes_with_long_common_prefixes_to_exact_depth(parts, depth):
    assert_suffix_order_matches_python(b"a" * depth + b"".join(parts), depth)


def test_suffixes_are_sorted_across_buckets(monkeypatch):
    monkeypatch.setattr(difference_cover, "_BUCKET_SUFFIXES", 256)
    text = generate_text(1, 200)
    assert (
        assert_suffix_order_matches_python(
            f"{text}{perturb_text(text, 0.02, 1)}{text}".encode(), 100
        )
        > 5
    )


@pytest.mark.parametrize("length, bucket_fragments", [(100, 2_000), (50, 2)])
def test_removes_only_previously_seen_spans(
    spark, in_small_parts, monkeypatch, length, bucket_fragments
):
    monkeypatch.setattr(anchors, "_SHARD_BYTES", 5_000)
    monkeypatch.setattr(anchors, "_SLICE_BYTES", 1_000)
    monkeypatch.setattr(anchors, "_RUNS_AT_A_TIME", 50)
    base = generate_text("base", 300)
    random_hex = random.Random(0).randbytes(length).hex()
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, perturb_text(base, 0.02, i)) for i in range(15)],
        *[
            (
                100 + i,
                f"{generate_text(i % 9, 12)} {BOILERPLATE_LINE} {generate_text(i, 30)}",
            )
            for i in range(40)
        ],
        *[(200 + i, base) for i in range(80)],
        (303, f"<{random_hex[:length]}>"),
        (304, f"({random_hex[:length]})"),
        (305, f"[{random_hex[: length - 1]}]"),
        (306, random_hex[length : length + 20]),
        (307, random_hex[length + 20 :]),
        (308, random_hex[length:]),
        (309, "é€" * 70),
    ]
    actual = remove_repeated_spans(
        documents(spark, rows), length, bucket_fragments
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(reference_span_removal(rows, length))
    assert {
        row[0]: row[3] for row in actual if row[0] in range(303, 309) and row[2]
    } == {304: b"()"}


def test_splits_bucket_skewed_by_boilerplate(spark):
    rows = [
        (i, f"{generate_text(i, 10)} {BOILERPLATE_LINE} {generate_text(-i, 10)}")
        for i in range(1, 400)
    ]
    fragments_df = documents(spark, rows).select(
        *doc_key_columns(), F.expr("0L as start"), F.expr("binary(text) as content")
    )
    with Workspace(spark, "buckets") as workspace:
        buckets_df = repeated_spans._split_skewed_buckets(
            workspace, fragments_df, 100, limit=20
        )
        assert buckets_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20


def test_shuffle_size_per_document_is_independent_of_shard_count():
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "digest": [1, 2],
            "content": [generate_text(n, 9_000).encode() for n in (1, 2)],
        }
    )
    shuffle_tables = [
        pa.Table.from_batches(anchors._shard_by_anchor(batch, 100, num_shards))
        for num_shards in (1, 10**7)
    ]
    assert (
        len({(len(runs), runs.nbytes) for runs in shuffle_tables}) == 1
        and shuffle_tables[0].nbytes < 1.3 * batch.nbytes
    )


def test_rejects_span_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeated_spans(documents(spark, []), length=8)
