"""Detect ledger entries that are likely data entry errors.

Funds call and distribute capital pro rata, so each amount is compared with the fund's other positions
as a share of commitment. A position with many entries of a type is compared with its own history
instead. In both cases, an amount is not flagged if other positions moved a similar share on the same day.

Dates are scored on posting lag, and on whether the entry is the only one that day in a fund that trades
on a fixed schedule. All baselines use medians and quartiles, so they are robust to the errors themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtally.functions.entries import CANCELLATION_PREFIX
from fundtally.functions.instructions import has_ids
from fundtally.functions.text import normalize_text
from fundtally.operators.keyed import attach
from fundtally.schemas import MONEY, POSITION_KEYS
from fundtally.session import materialize

# Scores are in robust standard deviations. Entries at or above this threshold are flagged for review.
ALERT_THRESHOLD = 4.0

# With fewer entries in a position, or positions in a fund, fall back to the next broader baseline.
_MIN_PEER_COUNT = 8
# With at least this many entries on a day, a single error cannot be the median.
_MIN_DAILY_ENTRIES = 3
# Lower bounds on the spread, in log10 units, so that near-identical peers do not inflate small deviations.
_MIN_AMOUNT_SPREAD = 0.3
_MIN_LAG_SPREAD = 0.5
_IQR_PER_STDDEV = 1.349
_FUND_KIND_KEYS = ["entity_id", "kind"]
_POSITION_KIND_KEYS = [*POSITION_KEYS, "kind"]
_OUTPUT_COLUMNS = [
    "txn_id",
    "src_order",
    *POSITION_KEYS,
    "type",
    "trade_date",
    "posted_date",
    "value",
]


def _round_to_hundredths(value: Column) -> Column:
    """Round to two decimals to reduce cardinality, which limits the memory used by exact percentiles."""
    return F.floor(value * 100 + 0.5) / 100


def _log_magnitude(value: Column) -> Column:
    return _round_to_hundredths(F.log10(value))


def _quartiles(value: Column | str, min_count: int = 1) -> Column:
    return F.when(F.count(value) >= min_count, F.percentile(value, [0.25, 0.5, 0.75]))


def _with_log_features(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add log10 features for the amount (`size`), the commitment (`scale`) and the posting lag in days (`lag`).

    `kind` is the entry type without the cancellation prefix, so a cancellation is grouped with its original.
    """
    by_position = snapshots.filter(has_ids()).groupBy(*POSITION_KEYS)
    commitments = by_position.agg(
        _log_magnitude(F.max("total_commitments")).alias("scale")
    )
    cancel_prefix = CANCELLATION_PREFIX.strip()
    return attach(entries, commitments, POSITION_KEYS).select(
        *_OUTPUT_COLUMNS,
        "scale",
        F.col("type").startswith(cancel_prefix).alias("cancels"),
        normalize_text(F.replace("type", F.lit(cancel_prefix))).alias("kind"),
        _log_magnitude(F.abs("value")).alias("size"),
        _log_magnitude(F.abs(F.datediff("posted_date", "trade_date")) + 1).alias("lag"),
    )


def _position_baselines(features: DataFrame) -> DataFrame:
    """Compute the baseline median and spread of `size` and `lag` per position and kind."""
    position_stats = features.groupBy(*_POSITION_KIND_KEYS, "scale").agg(
        F.count("size").alias("entries"),
        _quartiles("size").alias("own_size"),
        F.median("lag").alias("lag"),
    )
    position_stats = materialize(position_stats)

    # Weight positions equally, so that a pooled position does not dominate its fund's baseline.
    median_size = F.col("own_size")[1]
    metrics = {
        "size": median_size,
        "share": _round_to_hundredths(median_size - F.col("scale")),
        "lag": F.col("lag"),
    }
    fund_stats = position_stats.groupBy(*_FUND_KIND_KEYS).agg(
        *[
            _quartiles(metric, _MIN_PEER_COUNT).alias(f"fund_{name}")
            for name, metric in metrics.items()
        ]
    )
    global_stats = position_stats.groupBy("kind").agg(
        *[_quartiles(metric).alias(f"any_{name}") for name, metric in metrics.items()]
    )

    has_enough_history = has_ids() & (F.col("entries") >= _MIN_PEER_COUNT)
    shares = F.when(F.col("scale").isNotNull(), F.coalesce("fund_share", "any_share"))
    pro_rata = F.transform(shares, lambda share: share + F.col("scale"))
    quartiles = attach(
        position_stats, attach(fund_stats, global_stats, ["kind"]), _FUND_KIND_KEYS
    ).select(
        *_POSITION_KIND_KEYS,
        F.coalesce(
            F.when(has_enough_history, F.col("own_size")),
            pro_rata,
            "fund_size",
            "any_size",
        ).alias("size"),
        F.coalesce("fund_lag", "any_lag").alias("lag"),
    )
    baseline_cols = {
        **_baseline_columns("size", _MIN_AMOUNT_SPREAD),
        **_baseline_columns("lag", _MIN_LAG_SPREAD),
    }
    return quartiles.withColumns(baseline_cols).drop("size", "lag")


def _baseline_columns(name: str, min_spread: float) -> dict[str, Column]:
    lower, median, upper = (F.col(name)[index] for index in range(3))
    spread = F.greatest((upper - lower) / _IQR_PER_STDDEV, F.lit(min_spread))
    return {f"usual_{name}": median, f"{name}_spread": spread}


def _daily_fund_stats(features: DataFrame) -> DataFrame:
    """Per fund, kind and day, compute the median share if there are enough entries, or `rarity` if there is only one.

    Rarity is the fraction of the fund's entries of that kind that are the only entry on their trade date.
    """
    dated_entries = features.filter(~F.col("cancels")).dropna(
        subset=["entity_id", "trade_date"]
    )
    median_share = _quartiles(
        _round_to_hundredths(F.col("size") - F.col("scale")), _MIN_DAILY_ENTRIES
    )[1]
    daily_stats = dated_entries.groupBy(*_FUND_KIND_KEYS, "trade_date").agg(
        F.count("*").alias("entries"), median_share.alias("day_share")
    )
    is_single_entry = F.col("entries") == 1
    # Each window partition has one row per day, so its size is bounded by the date range.
    fund_window = Window.partitionBy(*_FUND_KIND_KEYS)
    rarity = F.count_if(is_single_entry).over(fund_window) / F.sum("entries").over(
        fund_window
    )
    return daily_stats.withColumn("rarity", F.when(is_single_entry, rarity)).drop(
        "entries"
    )


def score_entries(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute amount and timing anomaly scores for every current entry. Scores that cannot be computed are 0.

    `score` combines the two. At or above ALERT_THRESHOLD, `reason` names the strongest signal.
    """
    features = materialize(_with_log_features(entries, snapshots))
    size = F.col("size")
    baseline = F.col("usual_size")
    daily_baseline = F.col("day_share") + F.col("scale")
    with_baselines = (
        features.transform(attach, _position_baselines(features), _POSITION_KIND_KEYS)
        .transform(
            attach, _daily_fund_stats(features), [*_FUND_KIND_KEYS, "trade_date"]
        )
        .withColumn(
            "usual_size",
            F.when(
                F.abs(size - daily_baseline) < F.abs(size - baseline), daily_baseline
            ).otherwise(baseline),
        )
    )

    size_zscore = (size - baseline) / F.col("size_spread")
    lag_zscore = (F.col("lag") - F.col("usual_lag")) / F.col("lag_spread")
    # The final call on a commitment is just the remaining balance, so small amounts get half the weight.
    amount_signals = {
        "amount_too_large": size_zscore,
        "amount_too_small": -size_zscore / 2,
    }
    timing_signals = {
        "booked_before_trade": F.when(
            F.col("posted_date") < F.col("trade_date"), ALERT_THRESHOLD + F.col("lag")
        ),
        "booked_late": F.when(F.col("posted_date") > F.col("trade_date"), lag_zscore),
        "off_schedule": -F.log10("rarity"),
    }
    signals = amount_signals | timing_signals
    strongest_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("score"), F.lit(name).alias("sign"))
            for name in signals
        ]
    )
    return (
        with_baselines.withColumns(signals)
        .withColumn("expected_size", F.pow(10.0, "usual_size").try_cast(MONEY))
        .withColumn("amount_score", F.abs(F.greatest(*amount_signals, F.lit(0.0))))
        .withColumn("timing_score", F.abs(F.greatest(*timing_signals, F.lit(0.0))))
        .withColumn("score", F.hypot("amount_score", "timing_score"))
        .withColumn(
            "reason",
            F.when(F.col("score") >= ALERT_THRESHOLD, strongest_signal["sign"]),
        )
        .select(
            *_OUTPUT_COLUMNS,
            "expected_size",
            "amount_score",
            "timing_score",
            "score",
            "reason",
        )
    )
