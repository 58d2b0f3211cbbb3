"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier assigns each document posteriors over the domains, so at sampling rate r the document contributes
r x tokens x posterior to each domain. The rates minimise the squared distance between these expected totals and
the targets, subject to 0 <= r <= max_rate, using projected gradient descent initialised at a uniform rate.

A document's gradient is its posteriors times one small vector shared by all documents. Each iteration is a single
aggregation over a narrow table. It evaluates projected steps of many sizes, along both the plain gradient and the
gradient preconditioned by the domain overlap matrix, and selects the one with the smallest residual. This usually
converges in a few iterations, so rates are not persisted between them: tasks recompute them from the step history.
Nothing is grouped by domain, so large domains do not cause skew.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import flatten_bytes, list_array, struct_array
from fundtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    replicate_rows,
    hash_uniform,
    clean_text,
)
from fundtally.llm.subword_classifier import SubwordClassifier
from fundtally.llm.tasks import broadcast_lazy, make_text_udf
from fundtally.session import materialize

logger = logging.getLogger(__name__)

# Candidate step sizes, as multiples of a base step that is guaranteed not to overshoot.
_STEP_SIZES = 4.0 ** np.arange(12)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target domain mixture.

    `weights` are relative domain weights; unlisted domains get weight 0. If omitted, each domain is weighted by
    its token count raised to `exponent`, which upsamples small domains. `budget` is the mixture size relative to
    the corpus, and `max_rate` caps the expected number of copies of a document.

    A budget of None selects the largest budget, up to 1, at which no domain's shortfall exceeds the fraction
    `slack` of the mixture. The slack prevents a tiny domain from forcing all the others to be downsampled.
    """

    weights: Mapping[object, float] | None = None
    exponent: float = 0.7
    budget: float | None = 1.0
    max_rate: float = 4.0
    slack: float = 0.005
    tolerance: float = 1e-4
    seed: int = 0

    def targets(self, domains: Sequence, available_tokens: np.ndarray) -> np.ndarray:
        """Return the target token count for each domain."""
        if self.weights is None:
            weights = available_tokens**self.exponent
        else:
            weights = np.array(
                [self.weights.get(domain, 0) for domain in domains], float
            )
            if (
                set(self.weights) - set(domains)
                or weights.min() < 0
                or not weights.any()
            ):
                raise ValueError(
                    f"Weights must be of the domains {list(domains)}, not negative and not all 0."
                )
        proportions = weights / weights.sum()
        if self.budget is not None:
            return self.budget * available_tokens.sum() * proportions
        is_limiting = proportions > self.slack
        max_sizes = (
            self.max_rate
            * available_tokens[is_limiting]
            / (proportions[is_limiting] - self.slack)
        )
        return (
            max_sizes.min(initial=min(1, self.max_rate) * available_tokens.sum())
            * proportions
        )


@dataclass(frozen=True)
class RateModel:
    """Gradient descent history that determines any document's sampling rate, plus the resulting token totals.

    Each step is a vector over the domains and the fraction of the projected update that was applied.
    """

    first_rate: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...] = ()
    targets: np.ndarray | None = None
    expected: np.ndarray | None = None

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return each document's sampling rate after applying all steps."""
        rates = np.full(len(posteriors), float(self.first_rate))
        for step, alpha in self.steps:
            rates = (1 - alpha) * rates + alpha * np.clip(
                rates - (posteriors * step).sum(axis=1), 0, self.max_rate
            )
        return np.minimum(rates, self.max_rate)


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    follows_separator = np.append(True, data <= ord(" "))
    is_word_byte = ~follows_separator[1:]
    follows_separator[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_separator[:-1] & is_word_byte), offsets)
    )


def compute_domain_memberships(
    documents: DataFrame, model: SubwordClassifier, tokens: Column | None = None
) -> DataFrame:
    """Return DOC_KEY_COLUMNS, `n_tokens` and the `posteriors` over the model's labels for each row.

    The token count is the number of whitespace-separated words unless a `tokens` expression is given. Texts
    without letters get uniform posteriors.
    """
    get_model = broadcast_lazy(documents.sparkSession, lambda: model)
    num_domains = len(model.labels)

    def predict_domains(texts: pa.Array) -> pa.Array:
        posteriors, _ = get_model().predict(texts.to_pylist())
        posteriors = list_array(
            posteriors.ravel(), num_domains * np.arange(len(texts) + 1)
        )
        return struct_array(words=_count_words(texts), posteriors=posteriors)

    prediction = make_text_udf(
        predict_domains, "words long, posteriors array<double>", 1 << 16
    )(clean_text())
    n_tokens = (
        prediction["words"]
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    return documents.select(
        *doc_key_columns(),
        n_tokens.alias("n_tokens"),
        prediction["posteriors"].alias("posteriors"),
    )


def _posteriors_to_matrix(posteriors: pa.Array, num_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), num_domains)


def _compute_expected_tokens(
    memberships: DataFrame,
    num_domains: int,
    num_rows: int,
    rate_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the expected tokens per domain (columns) for each rate assignment (rows) produced by `rate_fn`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_rows, num_domains))
        for batch in batches:
            posteriors = _posteriors_to_matrix(batch["posteriors"], num_domains)
            totals += (rate_fn(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "tokens": totals.ravel()}
        )

    partial_sums = memberships.select("n_tokens", "posteriors").mapInArrow(
        sum_partition, "cell long, tokens double"
    )
    totals = np.zeros(num_rows * num_domains)
    for cell, tokens in partial_sums.groupBy("cell").sum("tokens").collect():
        totals[cell] = tokens
    return totals.reshape(num_rows, num_domains)


def _generate_candidate_steps(
    residual: np.ndarray, overlap: np.ndarray, tokens: float
) -> np.ndarray:
    """Return steps of every size along the gradient, both plain and preconditioned by the damped inverse of `overlap`."""
    damping, (eigvals, eigvecs) = tokens / _STEP_SIZES[:, None], np.linalg.eigh(overlap)
    return np.vstack(
        [
            residual / damping,
            (residual @ eigvecs / (np.maximum(eigvals, 0) + damping)) @ eigvecs.T,
        ]
    )


def _compute_candidate_rates(
    posteriors: np.ndarray, model: RateModel, steps: np.ndarray
) -> np.ndarray:
    """Stack the rate deltas per step, their limits at infinite step size, and the posteriors of unclipped documents."""
    rates = model.rates(posteriors)
    decrements = np.einsum("sd,nd->sn", steps, posteriors)
    updated_rates = np.clip(rates - decrements, 0, model.max_rate)
    limit_rates = model.max_rate * (decrements < 0)
    return np.vstack(
        [
            updated_rates - rates,
            limit_rates - rates,
            posteriors.T * ((rates > 0) & (rates < model.max_rate)),
        ]
    )


def fit_rates(
    memberships: DataFrame, domains: Sequence, config: MixtureConfig
) -> RateModel:
    """Fit sampling rates until the totals are within tolerance of the targets, or of the minimum achievable error.

    The tolerance is a fraction of the total mixture size. Infeasible targets produce the closest feasible mixture
    and a warning. Without a budget, fitting also stops once progress is slow and the remaining possible
    improvement is within the slack. `memberships` is scanned once per iteration, so it should be materialized.
    """
    overlap = _compute_expected_tokens(
        memberships, len(domains), len(domains), np.transpose
    )
    available_tokens = overlap.sum(axis=0)
    if not available_tokens.any():
        return RateModel(
            min(1 if config.budget is None else config.budget, config.max_rate),
            config.max_rate,
        )
    targets = config.targets(domains, available_tokens)
    model = RateModel(
        min(targets.sum() / available_tokens.sum(), config.max_rate), config.max_rate
    )
    residual = model.first_rate * available_tokens - targets
    abs_tolerance = config.tolerance * targets.sum()

    lower_bound = 0.0
    slack = config.slack * targets.sum() if config.budget is None else 0
    while np.abs(residual).max() > abs_tolerance:
        steps = _generate_candidate_steps(residual, overlap, available_tokens.sum())
        rate_fn = partial(_compute_candidate_rates, model=model, steps=steps)
        totals = _compute_expected_tokens(
            memberships, len(domains), 2 * len(steps) + len(domains), rate_fn
        )
        deltas, limit_deltas, overlap = np.split(totals, [len(steps), 2 * len(steps)])
        # The residual left along a direction after an infinite step is a lower bound on the error at any rates.
        lower_bound = max(
            lower_bound,
            *((residual + limit_deltas) * steps).sum(axis=1)
            / np.linalg.norm(steps, axis=1),
        )
        alphas = np.clip(
            -(deltas @ residual)
            / np.maximum((deltas**2).sum(axis=1), np.finfo(float).tiny),
            0,
            1,
        )
        error = np.linalg.norm(residual)
        candidate_errors = np.linalg.norm(residual + alphas[:, None] * deltas, axis=1)
        best = candidate_errors.argmin()
        improvement = error - candidate_errors[best]
        optimality_gap = error - lower_bound
        if (
            improvement <= 0
            or optimality_gap <= abs_tolerance
            or (improvement <= abs_tolerance and optimality_gap <= slack)
        ):
            level = logging.WARNING if config.budget is not None else logging.INFO
            achieved = (targets + residual).round()
            logger.log(
                level,
                "Of %s, %s tokens are wanted but %s can be had",
                domains,
                targets.round(),
                achieved,
            )
            break
        model = replace(model, steps=(*model.steps, (steps[best], alphas[best])))
        residual = residual + alphas[best] * deltas[best]
    logger.info("Fitted the rates in %d steps", len(model.steps))
    return replace(model, targets=targets, expected=targets + residual)


def plan_mixture(
    documents: DataFrame,
    model: SubwordClassifier,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return `compute_domain_memberships` plus each row's most likely `domain`, sampling `rate` and number of `copies`.

    `copies` is the rate, stochastically rounded using a hash of the document key and the seed. Duplicate rows
    all count and get the same random draw. A text without tokens still gets a rate, but does not affect the totals.
    If the model has no domains or the corpus has no tokens, every rate equals the budget, capped at `max_rate`.
    Rows with null ids or labels are classified normally, and ties go to the domain that sorts first. Long texts
    are not truncated, other columns are ignored, and empty input produces an empty plan.
    """
    memberships = materialize(compute_domain_memberships(documents, model, tokens))
    rate_model = fit_rates(memberships, model.labels, config)
    num_domains = len(model.labels)

    @F.arrow_udf("double")
    def predict_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(
            rate_model.rates(_posteriors_to_matrix(posteriors, num_domains))
        )

    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.get(
        F.lit([str(label) for label in model.labels]).cast("array<string>"),
        argmax_position - 1,
    )
    copies = F.floor(F.col("rate") + hash_uniform(*DOC_KEY_COLUMNS, F.lit(config.seed)))
    return memberships.withColumns(
        {"domain": domain, "rate": predict_rate("posteriors")}
    ).withColumn("copies", copies)


def sample_mixture(
    documents: DataFrame,
    model: SubwordClassifier,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the resampled corpus, with each full row replicated by its `copies` from `plan_mixture`."""
    return replicate_rows(documents, plan_mixture(documents, model, config, tokens))
