"""Estimate the probability that a position is open, using only platform data.

Positions are grouped by a few binned features, and the probability is the share of open positions
in each group. Sparse groups are smoothed toward a coarser feature level, and the coarsest level
toward a prior of 0.5. Owners are split into folds and each position is scored out of fold, so an
owner's labels cannot leak into its own scores. Training only needs counts per fold and feature
combination, regardless of the number of positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtally.functions.entries import PAYMENT_TYPES, signed_cash_amount, has_type
from fundtally.functions.instructions import has_ids
from fundtally.functions.money import TOLERANCE, coalesce_zero, total
from fundtally.operators.funding import position_totals
from fundtally.operators.register import any_unfunded
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

NUM_FOLDS = 10
# Smoothing weight of the coarser estimate, as a pseudo-count of positions.
_PRIOR_WEIGHT = 10
# Feature levels from coarse to fine. Each feature has at most six distinct values.
_FEATURE_LEVELS = [
    ["uncalled_band"],
    ["platform_says_unfunded"],
    ["ledger_falls_short", "transferred", "adjusted"],
]
_FEATURES = [name for level in _FEATURE_LEVELS for name in level]


def build_position_features(
    holdings: DataFrame, adjustments: DataFrame, entries: DataFrame
) -> DataFrame:
    """Build the features for each held position. Nulls are encoded as a separate category (-1)."""
    amount_columns = ["total_commitments", "total_contributions", "inception_unfunded"]
    lots = holdings.filter(has_ids()).select(*POSITION_KEYS, *amount_columns).distinct()
    holding_totals = lots.groupBy(*POSITION_KEYS).agg(
        *[F.sum(name).alias(name) for name in amount_columns]
    )
    adjustment_totals = position_totals(
        adjustments.distinct(), ["prior_calls"], "adjustment_count"
    )
    ledger_totals = entries.groupBy(*POSITION_KEYS).agg(
        total(signed_cash_amount([*PAYMENT_TYPES, "Transfer In"])).alias("booked"),
        F.bool_or(has_type("Transfer In")).alias("transferred"),
    )
    commitment = F.col("total_commitments")
    reported_unfunded = F.col("inception_unfunded")
    uncalled = F.coalesce(
        commitment - F.col("total_contributions"), reported_unfunded
    ) - coalesce_zero("prior_calls")
    is_overpaid = uncalled < -TOLERANCE
    is_paid = uncalled <= TOLERANCE
    is_fully_uncalled = uncalled >= commitment
    band = (
        F.when(is_overpaid, 0)
        .when(is_paid, 1)
        .when(is_fully_uncalled, 3)
        .when(uncalled.isNotNull(), 2)
    )
    features = {
        "uncalled_band": band,
        "platform_says_unfunded": reported_unfunded > TOLERANCE,
        "ledger_falls_short": commitment - coalesce_zero("booked") > TOLERANCE,
        "transferred": F.col("transferred"),
        "adjusted": F.col("adjustment_count").isNotNull(),
    }
    return (
        holding_totals.join(adjustment_totals, POSITION_KEYS, "left")
        .join(ledger_totals, POSITION_KEYS, "left")
        .select(
            *POSITION_KEYS,
            *[
                F.coalesce(feature.cast("int"), F.lit(-1)).alias(name)
                for name, feature in features.items()
            ]
        )
    )


def _out_of_fold_sum(count_column: str, features: list[str]) -> Column:
    feature_window = Window.partitionBy(*features)
    return F.sum(count_column).over(feature_window) - F.sum(count_column).over(
        Window.partitionBy(*features, "fold")
    )


def _fit(examples: DataFrame) -> DataFrame:
    """Compute the probability for each fold and feature combination (at most a few thousand rows)."""
    counts = examples.groupBy("fold", *_FEATURES).agg(
        F.count("*").alias("seen"), F.count_if("is_open").alias("open")
    )
    probability, features = F.lit(0.5), []
    for level in _FEATURE_LEVELS:
        features = features + level
        probability = (
            _out_of_fold_sum("open", features) + _PRIOR_WEIGHT * probability
        ) / (_out_of_fold_sum("seen", features) + _PRIOR_WEIGHT)
    return counts.select("fold", *_FEATURES, probability.alias("open_probability"))


def score_open_positions(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the `is_open` label and predicted `open_probability` for each position that is both registered and held."""
    labels = register.groupBy(*POSITION_KEYS).agg(any_unfunded().alias("is_open"))
    examples = build_position_features(holdings, adjustments, entries).join(
        labels, POSITION_KEYS
    )
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("owner_id"), NUM_FOLDS))
    )
    scored = examples.join(F.broadcast(_fit(examples)), ["fold", *_FEATURES])
    return scored.select(*POSITION_KEYS, "is_open", "open_probability")
