"""Forecast next quarter's capital calls per position.

A fund calls roughly the same share of commitments each time, capped at the uncalled balance.
The model learns how many such calls to expect, given the time since the fund's last call. It runs a
grid search over multipliers on earlier quarters and selects the one with the lowest absolute error.
The search is a single integer aggregation, so it scales with the cluster and the forecasts are
deterministic.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids
from fundtally.functions.money import coalesce_zero, total
from fundtally.operators.funding import position_totals
from fundtally.operators.keyed import attach
from fundtally.operators.ledger import (
    current_entries_between,
    dedupe_latest,
    filter_types,
)
from fundtally.quarters import next_quarter_end
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

_CANDIDATE_MULTIPLIERS = [step / 20 for step in range(51)]
# A position with more calls than this in a year is treated as a pool of many commitments. Its typical
# call is one fourth of the trailing year's total.
_POOLED_CALLS = 8
# Default call size for a fund with no calls in the past year, in thousandths of the commitment.
_DEFAULT_CALL = 150
# Maximum number of days since a fund's last call for each phase.
_PHASE_THRESHOLD_DAYS = {"just_called": 14, "calling": 180}


def _sum_calls(entries: DataFrame, *keys: str) -> DataFrame:
    calls = filter_types(entries, ["Contribution"]).filter(has_ids())
    return calls.groupBy(*POSITION_KEYS, *keys).agg(
        total(F.abs("value")).alias("called")
    )


def _next_quarter_end(quarter_end: Column) -> Column:
    return F.last_day(F.add_months(quarter_end, 3))


def _snapshot_commitments(snapshots: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return the `commitment` and `uncalled` balance per position and snapshot date."""
    committed, contributed, unfunded = map(
        F.col, ("total_commitments", "total_contributions", "inception_unfunded")
    )
    lots = (
        snapshots.filter(has_ids())
        .select(*POSITION_KEYS, "snapshot_date", committed, contributed, unfunded)
        .distinct()
    )
    positions = lots.groupBy(*POSITION_KEYS, "snapshot_date").agg(
        total(F.coalesce(committed, contributed + unfunded))
        .cast("double")
        .alias("commitment"),
        total(F.coalesce(unfunded, committed - contributed)).alias("stated_uncalled"),
    )
    prior_calls = position_totals(
        adjustments.distinct(), ["prior_calls"], "adjustment_count"
    )
    uncalled = (
        F.greatest(F.col("stated_uncalled") - coalesce_zero("prior_calls"), F.lit(0))
        .cast("double")
        .alias("uncalled")
    )
    return positions.join(prior_calls, POSITION_KEYS, "left").select(
        *POSITION_KEYS, "snapshot_date", "commitment", uncalled
    )


def _with_call_history(commitments: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each position's calls in the year up to the snapshot, and in the quarter after it."""
    snapshot_date = F.col("snapshot_date")
    days_ago = F.datediff(snapshot_date, "trade_date")
    in_last_year = days_ago.between(0, 364)
    in_next_quarter = (days_ago < 0) & (
        F.col("trade_date") <= _next_quarter_end(snapshot_date)
    )
    # Both sides have one row per position and day, so the join fan-out is bounded by the date range.
    with_calls = commitments.join(
        _sum_calls(entries, "trade_date"), POSITION_KEYS, "left"
    )
    return with_calls.groupBy(*commitments.columns).agg(
        F.count_if(in_last_year).alias("calls_last_year"),
        total(F.when(in_last_year, F.col("called")))
        .cast("double")
        .alias("called_last_year"),
        F.min(F.when(days_ago >= 0, days_ago)).alias("quiet_days"),
        total(F.when(in_next_quarter, F.col("called")))
        .cast("double")
        .alias("called_next"),
    )


def _with_fund_call_features(positions: DataFrame) -> DataFrame:
    """Add each position's `usual_call` and `phase`, based on medians across its fund's `investors`."""
    call_count, called_amount, commitment = map(
        F.col, ("calls_last_year", "called_last_year", "commitment")
    )
    is_pooled = call_count > _POOLED_CALLS
    # Integer thousandths and days keep cardinality low, which keeps the exact medians cheap.
    call_per_mille = F.floor(
        F.least(called_amount / call_count / commitment, F.lit(1)) * 1_000
    )
    fund_stats = positions.groupBy("entity_id", "snapshot_date").agg(
        F.count("*").alias("investors"),
        F.median(
            F.when((call_count > 0) & ~is_pooled & (commitment > 0), call_per_mille)
        ).alias("fund_call"),
        F.median("quiet_days").alias("fund_quiet_days"),
    )
    days_since_call = F.col("fund_quiet_days")
    phase = F.coalesce(
        F.when(is_pooled, "pooled"),
        *[
            F.when(days_since_call <= max_days, name)
            for name, max_days in _PHASE_THRESHOLD_DAYS.items()
        ],
        F.when(days_since_call.isNull(), "never_called").otherwise("dormant"),
    )
    pro_rata = commitment * F.coalesce("fund_call", F.lit(_DEFAULT_CALL)) / 1_000
    feature_cols = {
        "phase": phase,
        "usual_call": F.when(is_pooled, called_amount / 4).otherwise(pro_rata),
    }
    return attach(positions, fund_stats, ["entity_id", "snapshot_date"]).withColumns(
        feature_cols
    )


def _forecast(multiplier: Column) -> Column:
    return F.greatest(F.least(F.col("usual_call") * multiplier, "uncalled"), F.lit(0.0))


def _fit_multipliers(training_df: DataFrame) -> dict[str | None, float]:
    """Return the best multiplier for each phase in the training data, with the overall best under the key None."""
    # Use relative errors so that large positions do not dominate. A fund's investors are called
    # together, so their errors are correlated and are down-weighted as the investor count grows.
    relative_error = F.abs(
        _forecast(F.col("multiple")) - F.least("called_next", "commitment")
    ) / F.col("commitment")
    weighted_error = F.floor(
        F.least(relative_error, F.lit(1)) / F.sqrt("investors") * 1e6
    )
    errors = (
        training_df.filter((F.col("commitment") > 0) & (F.col("uncalled") > 0))
        .withColumn("multiple", F.explode(F.lit(_CANDIDATE_MULTIPLIERS)))
        .groupingSets([["multiple", "phase"], ["multiple"]], "multiple", "phase")
        .agg(F.sum(weighted_error).alias("error"))
    )
    return dict(
        errors.groupBy("phase")
        .agg(F.min(F.struct("error", "multiple"))["multiple"])
        .collect()
    )


def forecast_calls(
    deliveries: DataFrame, snapshots: DataFrame, adjustments: DataFrame, as_of: date
) -> DataFrame:
    """Return `predicted` calls for the quarter after the quarter end `as_of`, using only data known on that date."""
    snapshot_date = F.col("snapshot_date")
    entries = dedupe_latest(deliveries.filter(F.col("export_date") <= as_of))
    commitments = _snapshot_commitments(
        snapshots.filter(snapshot_date <= as_of), adjustments
    )
    features = _with_fund_call_features(
        materialize(_with_call_history(commitments, entries))
    )

    multipliers = _fit_multipliers(
        features.filter(_next_quarter_end(snapshot_date) <= as_of)
    )
    fallback = F.lit(multipliers.pop(None, 1.0))
    multiplier = F.coalesce(
        *[
            F.when(F.col("phase") == phase, value)
            for phase, value in multipliers.items()
        ],
        fallback,
    )
    return features.filter(snapshot_date == as_of).select(
        *POSITION_KEYS, _forecast(multiplier).alias("predicted")
    )


def backtest_calls(
    deliveries: DataFrame, snapshots: DataFrame, adjustments: DataFrame, as_of: date
) -> DataFrame:
    """Return the forecast as of a past quarter end alongside the `actual` calls in the full current ledger."""
    actuals = _sum_calls(
        current_entries_between(
            deliveries, as_of + timedelta(1), next_quarter_end(as_of)
        )
    )
    with_actuals = forecast_calls(deliveries, snapshots, adjustments, as_of).join(
        actuals, POSITION_KEYS, "left"
    )
    return with_actuals.select(
        *POSITION_KEYS, "predicted", coalesce_zero("called").alias("actual")
    )
