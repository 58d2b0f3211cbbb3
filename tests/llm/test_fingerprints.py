"""Test fingerprints against a per-document reference implementation, and their similarity on known cases."""

import string
from functools import reduce
from itertools import count, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundtally.llm import fingerprints
from fundtally.llm.fingerprints import (
    MAX_PIECES,
    WINDOW,
    compare_versions,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def polynomial_hash(content):
    return reduce(
        lambda acc, byte: (acc * GOLDEN_RATIO_64 + byte + 1) % 2**64,
        reversed(content),
        0,
    )


def chunk_hash(content):
    value = polynomial_hash(content)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_similarity(left, right):
    def parse_signatures(fingerprint):
        size, fine, coarse = fingerprint.split(":")
        return {int(size): fine, 2 * int(size): coarse}

    def edit_similarity(source, target):
        costs = list(range(len(target) + 1))
        for source_char in source:
            prev_costs, costs = costs, [costs[0] + 1]
            for i, target_char in enumerate(target):
                costs.append(
                    min(
                        costs[-1] + 1,
                        prev_costs[i + 1] + 1,
                        prev_costs[i] + (source_char != target_char),
                    )
                )
        return 1 - costs[-1] / max(len(source), len(target), 1)

    left_sigs = parse_signatures(left)
    right_sigs = parse_signatures(right)
    return max(
        (
            edit_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0,
    )


def fingerprint_by_hand(text):
    content = (text or "").encode()
    window_hashes = [
        polynomial_hash(content[start : start + WINDOW])
        for start in range(len(content) - WINDOW)
    ]
    rolling_hashes = [
        (value ^ value >> 29) * GOLDEN_RATIO_64 % 2**64 for value in window_hashes
    ]

    def find_boundaries(block_size):
        candidates = [
            pos
            for pos, value in enumerate(rolling_hashes)
            if value * block_size < 2**64
        ]
        cuts = [
            pos
            for pos in candidates
            if rolling_hashes[pos] not in rolling_hashes[max(0, pos - block_size) : pos]
        ]
        for cut, end in pairwise([-1, *cuts, len(rolling_hashes)]):
            too_long = end - cut > 4 * block_size
            while too_long and end - cut > 2 * block_size:
                cuts.append(
                    cut := min(
                        range(cut + block_size, cut + 2 * block_size),
                        key=rolling_hashes.__getitem__,
                    )
                )
        return sorted({0, *(WINDOW + cut for cut in cuts), len(content)})

    def build_signature(block_size):
        chunks = [
            content[start:end] for start, end in pairwise(find_boundaries(block_size))
        ]
        return "".join(BASE64_ALPHABET[chunk_hash(chunk) >> 58] for chunk in chunks)

    size = next(
        2**bits for bits in count(1) if len(find_boundaries(2**bits)) <= MAX_PIECES + 1
    )
    return f"{size}:{build_signature(size)}:{build_signature(2 * size)}"


def test_fingerprints_match_per_document_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (size, generate_text(size, 400)[:size])
            for size in (*range(1, 12), 70, 130, 140, 600, 2_000)
        ],
    ]
    actual = fingerprint_documents(documents(spark, rows)).collect()
    expected = [(row[0], fingerprint_by_hand(row[1])) for row in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert dict(actual)[10_001] == dict(actual)[10_002] == "2::"


def test_hashing_in_slices_does_not_change_fingerprint(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BYTES_AT_A_TIME", 50)
    texts = ["", "tiny", generate_text(1, 900), "again " * 700, "a" * 999]
    assert fingerprints._piecewise_hashes(pa.array(texts)).to_pylist() == list(
        map(fingerprint_by_hand, texts)
    )


def test_version_similarity_matches_reference(spark):
    texts = [
        generate_text(num_words, num_words) for num_words in (0, 1, 20, 150, 170, 600)
    ]
    rows = [
        (text, text[: len(text) * 3 // 4] + other[: len(text) // 4], other)
        for text in texts
        for other in texts
    ]
    versions_df = spark.createDataFrame(
        [*rows, (None, "", None)], "text string, edited string, next string"
    )
    for row in compare_versions(
        versions_df, "text", {"edited": "edited", "next": "next"}
    ).collect():
        base, *others = map(fingerprint_by_hand, row[:3])
        assert [row.near_edited, row.near_next] == pytest.approx(
            [reference_similarity(base, other) for other in others]
        )


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    cases = [
        ("8:ABCD:XY", "8:ABCD:XY", 1.0),
        ("8:ABCD:XY", "8:ABD:XZ", 0.75),
        ("8:ABCD:XY", "16:XZ:Q", 0.5),
        ("16:XZ:Q", "8:ABCD:XY", 0.5),
        ("8:ABCD:XY", "32:ABCD:XY", 0.0),
        ("2::", "2::", 1.0),
        ("2::", "2:A:A", 0.0),
        ("2::", None, None),
    ]
    pairs_df = spark.createDataFrame(cases, "one string, other string, expected double")
    assert (
        list(
            map(
                tuple,
                pairs_df.withColumn(
                    "expected", fingerprint_similarity(F.col("one"), F.col("other"))
                ).collect(),
            )
        )
        == cases
    )


@pytest.mark.parametrize("place", [0.0, 0.5, 1.0])
def test_insertion_at_any_position_changes_fingerprint_but_keeps_similarity_high(
    spark, place
):
    texts = [generate_text(num_words, num_words) for num_words in (100, 1_000, 50_000)]
    positions = [int(place * len(text)) for text in texts]
    rows = [
        (
            text,
            text[:pos] + generate_text("more", len(text) // 50) + text[pos:],
            generate_text("other", text.count(" ")),
            "replaced",
        )
        for text, pos in zip(texts, positions)
    ]
    versions_df = spark.createDataFrame(
        rows, "text string, longer string, other string, near_edit string"
    )
    for row in compare_versions(
        versions_df, "text", {"edit": "longer", "other": "other"}
    ).collect():
        assert 0.7 < row.near_edit < 1 and row.near_other < 0.25


def test_repetitive_text_is_chunked_evenly_and_stays_similar_after_edit(spark):
    # The repeated words and lines are synthetic test data.
    patterns = [
        "a",
        *(
            f"{generate_text(seed, num_words)}\n"
            for num_words in (1, 2, 5, 12)
            for seed in range(5)
        ),
    ]
    texts = [(pattern * 4_000)[:4_000] for pattern in patterns]
    texts += [
        "".join(f"{word} " * 100 for word in generate_text(seed, 20).split())[:4_000]
        for seed in range(5)
    ]
    random_text = generate_text("plain", 1_000)[:4_000]
    rows = [(text, text[:3_000] + random_text[:1_000], random_text) for text in texts]
    rows += [(text, random_text[:101] + text, random_text) for text in texts]
    rows += [(random_text, random_text[:3_000] + text[:1_000], text) for text in texts]
    versions_df = spark.createDataFrame(
        rows, "text string, edited string, other string"
    )
    for row in compare_versions(
        versions_df, "text", {"edit": "edited", "other": "other"}
    ).collect():
        assert MAX_PIECES // 4 <= len(row.fingerprint.split(":")[1]) <= MAX_PIECES
        assert 0.5 < row.near_edit < 1 and row.near_other < 0.25
