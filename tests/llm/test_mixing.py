"""Test that data mixtures meet their targets, including when documents belong to multiple domains."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundtally.llm.mixing import MixtureConfig, fit_rates, sample_mixture, plan_mixture
from fundtally.llm.subword_classifier import fit_classifier
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_multilingual_rows

ROWS = make_multilingual_rows({"north": 700, "south": 200, "east": 100})


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(documents(spark, ROWS), "lang")


def fit_sampling_rates(spark, tokens, posteriors, config):
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": tokens, "posteriors": posteriors.tolist()})
    )
    return fit_rates(memberships_df, list("abc")[: posteriors.shape[1]], config).rates(
        posteriors
    )


def test_rates_match_least_squares_when_bounds_are_inactive(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    rates = fit_sampling_rates(
        spark, tokens, posteriors, MixtureConfig({"a": 4, "b": 3, "c": 3})
    )
    residual = tokens.sum() * np.array([0.4, 0.3, 0.3]) - tokens @ posteriors
    min_norm_update = np.linalg.lstsq(posteriors.T * np.sqrt(tokens), residual)[
        0
    ] / np.sqrt(tokens)
    assert rates == pytest.approx(1 + min_norm_update, abs=2e-3)


def test_targets_are_met_when_rates_hit_both_bounds(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    rates = fit_sampling_rates(
        spark,
        tokens,
        posteriors,
        MixtureConfig({"a": 32, "b": 34, "c": 34}, max_rate=2.5),
    )
    assert (rates.min(), rates.max()) == (0, 2.5)
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        [0.32, 0.34, 0.34], abs=1e-3
    )


def test_infeasible_targets_return_closest_mixture_and_log_warning(spark, caplog):
    rates = fit_sampling_rates(
        spark,
        np.array([900, 100]),
        np.eye(2),
        MixtureConfig({"a": 1, "b": 1}, max_rate=2),
    )
    assert rates == pytest.approx([500 / 900, 2], abs=1e-3)
    assert "can be had" in caplog.text


def brute_force_min_distance(contributions, targets, max_rate):
    """Return the minimum feasible distance to the targets, trying each rate fixed at 0, fixed at max_rate or free."""
    distances = []
    for fixed_rates in map(
        np.array, product([0, max_rate, np.nan], repeat=len(contributions))
    ):
        is_free = np.isnan(fixed_rates)
        rates = np.nan_to_num(fixed_rates)
        rates[is_free] = np.linalg.lstsq(
            contributions[is_free].T, targets - rates @ contributions
        )[0]
        if 0 <= rates.min() and rates.max() <= max_rate:
            distances.append(np.linalg.norm(rates @ contributions - targets))
    return min(distances)


def test_minimizes_distance_to_infeasible_targets_with_soft_memberships(spark):
    rates = fit_sampling_rates(
        spark,
        np.array([1_000, 1_000]),
        np.array([[0.8, 0.2], [0.6, 0.4]]),
        MixtureConfig({"a": 1, "b": 3}),
    )
    assert rates == pytest.approx([0, 45 / 26], abs=1e-3)


@pytest.mark.parametrize("seed", range(4))
def test_distance_matches_bounded_least_squares(spark, seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(1, 500, 6)
    posteriors = rng.dirichlet([3, 1, 0.5], 6)
    weights = rng.dirichlet([1, 2, 4])
    rates = fit_sampling_rates(
        spark, tokens, posteriors, MixtureConfig(dict(zip("abc", weights)), max_rate=2)
    )
    contributions = tokens[:, None] * posteriors
    targets = tokens.sum() * weights
    min_distance = brute_force_min_distance(contributions, targets, 2)
    assert min_distance > 1 and np.linalg.norm(
        rates @ contributions - targets
    ) == pytest.approx(min_distance, abs=1e-4 * sum(tokens))


@pytest.mark.parametrize(
    "tokens, rates",
    [
        ([700], [1]),
        ([500, 500], [1, 1]),
        ([10**9, 1], [1, 1]),
        ([900, 100], [0.5 * 100 / 0.495 / 900, 1]),
    ],
    ids=["one domain", "balanced", "a trace", "lopsided"],
)
def test_unset_budget_downsamples_only_as_weights_require(spark, tokens, rates):
    config = MixtureConfig(exponent=0.7 if 1 in tokens else 0, budget=None, max_rate=1)
    assert fit_sampling_rates(
        spark, np.array(tokens), np.eye(len(tokens)), config
    ) == pytest.approx(rates, abs=1e-3)


def test_domain_with_negligible_posteriors_does_not_distort_rates(spark):
    posteriors = np.array([[0.9999, 0, 0.0001], [0, 0.999, 0.001]])
    rates = fit_sampling_rates(
        spark,
        np.array([8_000, 2_000]),
        posteriors,
        MixtureConfig({"a": 60, "b": 39, "c": 1}),
    )
    assert rates == pytest.approx([6_000 / 8_000, 3_900 / 2_000], rel=0.01)


@pytest.mark.parametrize("weights", [{"a": 1, "z": 1}, {"a": 2, "b": -1}, {"a": 0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights must"):
        MixtureConfig(weights).targets(["a", "b"], np.ones(2))


def test_sampled_mixture_matches_target_proportions(spark, model, capsys):
    df = documents(spark, ROWS)
    mixture_df = sample_mixture(
        df, model, MixtureConfig({"north": 2, "south": 1, "east": 1})
    )
    word_counts = Counter()
    for row in mixture_df.collect():
        word_counts[row.lang] += len(row.text.split())
    total_words = sum(len(text.split()) for _, text, _ in ROWS)
    assert mixture_df.columns == df.columns
    mixture_df.select("doc_id").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {
        lang: count / total_words for lang, count in word_counts.items()
    } == pytest.approx({"north": 0.5, "south": 0.25, "east": 0.25}, abs=0.035)


def test_mixture_plan_covers_edge_case_rows_and_is_independent_of_partitioning(
    spark, model
):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    plan, repartitioned_plan = (
        plan_mixture(documents(spark, rows, num_partitions), model).collect()
        for num_partitions in (1, 5)
    )
    assert Counter((row.doc_id, row.copies) for row in plan) == Counter(
        (row.doc_id, row.copies) for row in repartitioned_plan
    )
    assert len(plan) == len(rows) and all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan
    )
    assert {
        (row.n_tokens, row.domain)
        for row in plan
        if row.doc_id in (10_001, 10_002, 10_003)
    } == {(0, "east")}
    sampled_counts = Counter(
        row.doc_id for row in sample_mixture(documents(spark, rows), model).collect()
    )
    assert sampled_counts == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_budget_applies_uniformly_without_domains(spark):
    df = documents(spark, [(1, "some text"), (2, None)])
    plan_df = plan_mixture(
        df, fit_classifier(df, "lang"), MixtureConfig(budget=2), tokens=F.length("text")
    )
    assert sorted(plan_df.select("n_tokens", "domain", "copies").collect()) == [
        (0, None, 2),
        (9, None, 2),
    ]
