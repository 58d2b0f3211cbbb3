"""Latency metrics: ledger entry arrival delays, and subscription approval and payment times.

Percentiles are exact. They are computed from per-value counts merged across tasks. The values are
whole days, so their cardinality is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtally.analytics.follow_up import attach_later_trades
from fundtally.functions.entries import PAYMENT_TYPES
from fundtally.functions.instructions import is_subscription
from fundtally.functions.money import total
from fundtally.functions.text import normalize_group_name
from fundtally.operators.keyed import first_per_key
from fundtally.operators.ledger import LOOKBACK_DAYS

_DELAY_PERCENTILES = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}


def late_entry_profile(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize, per fund, the days from trade to first delivery and the entries a lookback window would miss."""
    fund_window = Window.partitionBy("entity_id")
    delay_counts = (
        first_per_key(
            deliveries.filter(F.col("txn_id").isNotNull()), ["txn_id"], ["src_order"]
        )
        .dropna(subset=["entity_id", "trade_date"])
        .groupBy("entity_id", F.datediff("export_date", "trade_date").alias("delay"))
        .agg(F.count("*").alias("entries"), F.sum(F.abs("value")).alias("size"))
        .withColumn("so_far", F.sum("entries").over(fund_window.orderBy("delay")))
        .withColumn("in_fund", F.sum("entries").over(fund_window))
    )
    delay = F.col("delay")
    return delay_counts.groupBy("entity_id").agg(
        F.sum("entries").alias("entries"),
        F.sum(F.when(delay > lookback_days, F.col("entries")).otherwise(0)).alias(
            "missed"
        ),
        total(F.when(delay > lookback_days, F.col("size"))).alias("missed_value"),
        *[
            F.min(
                F.when(F.col("so_far") * 100 >= F.col("in_fund") * percentile, delay)
            ).alias(name)
            for name, percentile in _DELAY_PERCENTILES.items()
        ],
    )


def subscription_cycle_times(register: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute, per advisor, the median days from a subscription instruction to its approval and first payment."""
    subscriptions = register.filter(
        is_subscription() & F.col("instruction_date").isNotNull()
    )
    with_payments = attach_later_trades(subscriptions, entries, PAYMENT_TYPES)
    approval_lag = F.datediff("approval_date", "instruction_date")
    to_approval = F.when(approval_lag >= 0, approval_lag)
    to_payment = F.datediff("first_trade", "instruction_date")
    return with_payments.groupBy(normalize_group_name("advisor").alias("advisor")).agg(
        F.count("*").alias("subscriptions"),
        F.count(to_approval).alias("approved"),
        F.count(to_payment).alias("paid"),
        F.median(to_approval).alias("median_days_to_approval"),
        F.median(to_payment).alias("median_days_to_payment"),
    )
