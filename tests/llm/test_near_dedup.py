"""Test signature accuracy, and check near-duplicate classes against a brute-force pairwise reference."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from fundtally.llm import darts, near_dedup, shingles, words
from fundtally.llm.darts import compute_signatures
from fundtally.llm.near_dedup import NearDedupConfig, near_duplicates
from fundtally.llm.tasks import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    perturb_text,
)


def reference_duplicate_classes(rows):
    """Return a Counter of the expected (doc_id, class_id) pairs.

    Texts are connected if their weighted Jaccard similarity is at least 0.8.
    The class ID is the smallest document ID in the connected component.
    """
    shingle_counts = {}
    texts_by_shingle = defaultdict(list)
    for text in {row[1] or "" for row in rows}:
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        shingle_counts[text] = Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )
        for shingle in shingle_counts[text]:
            texts_by_shingle[shingle].append(text)
    components = {text: {text} for text in shingle_counts}
    for left, right in {
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    }:
        overlap = (shingle_counts[left] & shingle_counts[right]).total()
        if 5 * overlap >= 4 * (
            shingle_counts[left].total() + shingle_counts[right].total() - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    class_ids = {
        text: min(
            (doc_id for member in components[text] for doc_id in ids_by_text[member]),
            key=id_order,
        )
        for text in shingle_counts
    }
    return Counter((row[0], class_ids[row[1] or ""]) for row in rows)


def make_near_duplicate_pages(count, unique_word_count):
    """Generate near-duplicate page pairs from a shared template.

    Each pair has its own unique words, and its second page has one extra word.
    """
    template = generate_text("template", 160)
    unique_texts = [
        " ".join(f"p{page}w{word}" for word in range(unique_word_count(page)))
        for page in range(count // 2)
    ]
    return [
        (doc_id, f"{template} {unique_texts[doc_id // 2]}{' again' * (doc_id % 2)}")
        for doc_id in range(count)
    ]


def signed(*weight_lists, size):
    weights = np.concatenate(weight_lists, dtype=float)
    universe = np.random.default_rng(0).integers(0, 2**63, 10_000, np.uint64)
    elements = np.concatenate(
        [universe[: len(set_weights)] for set_weights in weight_lists]
    )
    set_ids = np.repeat(
        np.arange(len(weight_lists)), [len(set_weights) for set_weights in weight_lists]
    )
    return compute_signatures(
        elements[weights > 0],
        weights[weights > 0],
        set_ids[weights > 0],
        len(weight_lists),
        size,
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [3]),
        ([0.5, 2.25, 0], [1.5, 2, 0.7]),
        ([1] * 9_000 + [0] * 1_000, [0] * 1_000 + [1] * 9_000),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = signed(one, other, size=4_000)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    batch_signatures = signed([2, 1, 1], [], [1] * 500, size=125)
    assert np.array_equal(batch_signatures[0], signed([2, 1, 1], size=125)[0])
    assert batch_signatures[0].all() and not batch_signatures[1].any()


def test_signature_is_independent_of_chunk_size(monkeypatch):
    def compute_text_signatures(texts):
        return compute_signatures(
            *shingles.Shingles(pa.array(texts), 5).weighted(), len(texts), 125
        )

    texts = [
        "two words",
        f"{generate_text(1, 300)} " * 2,
        "",
        f"{'a' * 99}、{generate_text(2, 50)} ... ",
    ]
    expected = compute_text_signatures(texts)
    for module, limit_name in {
        words: "_PIECE",
        shingles: "_SHINGLES_AT_A_TIME",
        darts: "_ELEMENTS_AT_A_TIME",
    }.items():
        monkeypatch.setattr(module, limit_name, 13)
    assert np.array_equal(compute_text_signatures(texts), expected)


@pytest.mark.parametrize(
    "rule",
    [NearDedupConfig(), NearDedupConfig(crowd=4, tile_texts=5)],
    ids=["usual", "tiny tiles"],
)
def test_duplicate_classes_match_pairwise_reference(spark, rule):
    base = generate_text("base", 200)
    chain = generate_text("chain", 400).split()
    passage = generate_text("passage", 50)
    numbered_words = [f"w{i}" for i in range(14)]
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, perturb_text(base, 0.02, i)) for i in range(120)],
        *[(200 + i, " ".join(chain[8 * i : 8 * i + 120])) for i in range(30)],
        *[(300 + i, f"{passage} {generate_text(i, i % 25)}") for i in range(100)],
        *[(400 + i, "copied word for word, many times") for i in range(150)],
        *[(600 + count, " ".join(numbered_words[:count])) for count in (14, 12, 10)],
        *[
            (800 + i, text)
            for i, text in make_near_duplicate_pages(80, lambda page: 12 + page)
        ],
        (700, "Too Short!"),
        (701, "too, short"),
        (702, "short too"),
    ]
    actual = near_duplicates(documents(spark, rows), rule).collect()
    expected = reference_duplicate_classes(rows)
    assert Counter((row.doc_id, row.class_id) for row in actual) == expected
    assert {(229, 200), (614, 612), (610, 610), (701, 700), (702, 702)} <= set(expected)
    kept_ids = Counter(row.doc_id for row in actual if row.kept)
    assert kept_ids == Counter({class_id for _, class_id in expected}) + Counter(
        [10_008]
    )


@pytest.fixture
def effort(monkeypatch):
    """Count the candidate pairs compared and the texts fetched during verification."""
    original_verify = near_dedup._verify
    counts = Counter()

    def verify_spy(comparisons_df, texts, rule):
        side_counts_df = comparisons_df.groupBy("contest").agg(
            F.count_if("on_right"), F.count_if(~F.col("on_right"))
        )
        for _, right_count, left_count in side_counts_df.collect():
            counts.update(
                pairs=right_count * left_count, texts=right_count + left_count
            )
        return original_verify(comparisons_df, texts, rule)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return counts


def test_candidates_include_all_similar_pairs_in_skewed_bucket(spark):
    pages = [
        text for _, text in make_near_duplicate_pages(60, lambda page: 5 + 2 * page)
    ]
    pages += [
        " ".join(generate_text("chain", 300).split()[3 * i : 90 + 4 * i])
        for i in range(40)
    ]
    page_shingles = shingles.Shingles(pa.array(pages), 5)
    labels = [node % 3 and node for node in range(len(pages))]
    shingle_sets = [
        set(units)
        for units in np.split(page_shingles.units(), page_shingles.bounds[1:-1])
    ]
    members = [
        (0, len(pages), node, len(shingle_sets[node]), label)
        for node, label in enumerate(labels)
    ]
    unresolved_df = spark.createDataFrame(
        members, ["bucket", "members", "node", "size", "label"]
    )
    with Workspace(spark, "crowd") as workspace:
        texts_df = spark.createDataFrame(list(enumerate(pages)), ["node", "text"])
        comparison_rows = near_dedup._build_group_comparisons(
            near_dedup._build_candidate_groups(
                workspace, unresolved_df, texts_df, NearDedupConfig()
            )
        ).collect()

    sides_by_comparison = defaultdict(lambda: ([], []))
    for row in comparison_rows:
        sides_by_comparison[row.contest][row.on_right].append(row.node)
    candidate_pairs = {
        frozenset(pair)
        for sides in sides_by_comparison.values()
        for pair in product(*sides)
    }
    similar_pairs = {
        frozenset([i, j])
        for i, j in combinations(range(len(pages)), 2)
        if labels[i] != labels[j]
        and 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
    }
    assert (
        len(similar_pairs) > 300
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 3 * len(similar_pairs)
    )


def test_verification_scales_linearly_for_templated_page_pairs(spark, effort):
    for count in (2_000, 8_000):
        effort.clear()
        actual = near_duplicates(
            documents(
                spark, make_near_duplicate_pages(count, lambda page: 25 + page % 20)
            )
        ).collect()
        assert all(row.class_id == row.doc_id - row.doc_id % 2 for row in actual)
        assert max(effort["pairs"], effort["texts"]) < 6 * count


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(spark, effort):
    base = generate_text("base", 150)
    rows = [(i, perturb_text(base, 0.025, i)) for i in range(3_000)]
    class_sizes = Counter(
        row.class_id for row in near_duplicates(documents(spark, rows)).collect()
    )
    assert 1_000 < max(class_sizes.values()) < 2_500
    assert effort["pairs"] < 10 * len(rows)
