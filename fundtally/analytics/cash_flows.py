"""Cash flow time series derived from the current ledger entries.

Entries are aggregated by day or quarter before any window function is applied. Window partition size
is therefore bounded by the date range, regardless of how many entries a position or fund has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtally.functions.entries import PAYMENT_TYPES, PAYOUT_TYPES, signed_cash_amount
from fundtally.functions.instructions import has_ids, is_buy
from fundtally.functions.money import coalesce_zero, safe_ratio, total
from fundtally.operators.keyed import attach
from fundtally.operators.ordered import OrderedGroups
from fundtally.schemas import POSITION_KEYS, TOTAL
from fundtally.session import materialize


def dated_cash(entries: DataFrame) -> DataFrame:
    """Return cash entries that have a trade date, as `paid_in` or `paid_out` amounts. Cancellations are negative."""
    flows = entries.select(
        *POSITION_KEYS,
        "trade_date",
        signed_cash_amount(PAYMENT_TYPES).alias("paid_in"),
        signed_cash_amount(PAYOUT_TYPES).alias("paid_out"),
    )
    return flows.filter(
        F.col("trade_date").isNotNull() & F.coalesce("paid_in", "paid_out").isNotNull()
    )


def _get_payments(entries: DataFrame) -> DataFrame:
    return (
        dated_cash(entries)
        .filter(has_ids() & F.col("paid_in").isNotNull())
        .drop("paid_out")
    )


def funding_progress(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Return cumulative paid and committed capital, and their ratio, for each position and payment date."""
    commitments = register.filter(has_ids() & is_buy()).select(
        *POSITION_KEYS,
        F.col("instruction_date").alias("trade_date"),
        "original_commitment",
    )
    daily_totals = (
        _get_payments(entries)
        .unionByName(commitments, allowMissingColumns=True)
        .groupBy(*POSITION_KEYS, "trade_date")
        .agg(
            F.sum("paid_in").cast(TOTAL).alias("paid"),
            total("original_commitment").alias("committed"),
        )
    )
    # Sort nulls first so that undated commitments count from the start.
    cumulative_window = Window.partitionBy(*POSITION_KEYS).orderBy(
        F.asc_nulls_first("trade_date")
    )
    return (
        daily_totals.withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in ("paid", "committed")
            }
        )
        .filter(F.col("paid").isNotNull())
        .withColumn("funded_share", safe_ratio("paid_to_date", "committed_to_date"))
        .drop("committed")
    )


def commitment_drawdown(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Allocate each position's net payments to its buy instructions in FIFO order.

    An instruction is funded when cumulative payments reach its `level`, the cumulative commitment up
    to and including it. Instructions and daily payments are unioned and sorted by `level` descending,
    so the running minimum of `trade_date` gives each instruction's funding date. This avoids a range
    join between instructions and payment dates.
    """
    commitment = F.col("original_commitment")
    instruction_date = F.col("instruction_date")
    fifo_order = OrderedGroups(
        POSITION_KEYS, [instruction_date.isNull(), instruction_date, "src_order"]
    )
    buys = (
        register.filter(has_ids() & is_buy() & (commitment > 0))
        .select("src_order", *POSITION_KEYS, commitment, instruction_date)
        .transform(fifo_order.with_running, "committed_before", F.sum, commitment)
        .select(
            "src_order",
            *POSITION_KEYS,
            commitment,
            (coalesce_zero("committed_before") + commitment).alias("level"),
        )
    )

    daily_payments = (
        _get_payments(entries)
        .groupBy(*POSITION_KEYS, "trade_date")
        .agg(F.sum("paid_in").alias("paid"))
    )
    daily_payments = daily_payments.withColumn(
        "level",
        F.sum("paid").over(Window.partitionBy(*POSITION_KEYS).orderBy("trade_date")),
    )
    buys_and_payments = materialize(
        buys.unionByName(daily_payments, allowMissingColumns=True)
    )

    level_desc_order = OrderedGroups(POSITION_KEYS, [-F.col("level"), "src_order"])
    with_funding_date = level_desc_order.with_running(
        buys_and_payments, "funded_on", F.min, F.col("trade_date")
    ).filter(F.col("src_order").isNotNull())
    net_paid = buys_and_payments.groupBy(*POSITION_KEYS).agg(
        total("paid").alias("net_paid")
    )
    remaining = F.least(
        F.greatest(F.col("level") - F.col("net_paid"), F.lit(0)), commitment
    ).cast(TOTAL)
    return attach(with_funding_date, net_paid, POSITION_KEYS).select(
        "src_order",
        *POSITION_KEYS,
        commitment,
        (commitment - remaining).alias("allocated"),
        remaining.alias("remaining"),
        "funded_on",
    )


def _explode_period_days(snapshots: DataFrame) -> DataFrame:
    """Explode each period between consecutive snapshots into days, inclusive. A date appears at most twice."""
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    periods = dates.select(
        "dates", F.posexplode("dates").alias("index", "period_end")
    ).filter(F.col("index") > 0)
    periods = periods.select(
        "period_end", F.get("dates", F.col("index") - 1).alias("period_start")
    )
    return periods.withColumn(
        "day", F.explode(F.sequence("period_start", "period_end"))
    )


def roll_forward(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Break down each position's change in value between consecutive snapshots into cash in, cash out and gain."""
    valuations = snapshots.select(
        *POSITION_KEYS,
        F.col("snapshot_date").alias("day"),
        coalesce_zero("market_value").alias("worth"),
    )
    events = valuations.unionByName(
        dated_cash(entries).withColumnRenamed("trade_date", "day"),
        allowMissingColumns=True,
    )
    is_period_start = F.col("day") == F.col("period_start")
    period_totals = (
        events.filter(has_ids())
        .join(F.broadcast(_explode_period_days(snapshots)), "day")
        .groupBy("period_end", *POSITION_KEYS, "period_start")
        .agg(
            F.sum(F.when(is_period_start, F.col("worth"))).alias("opening_value"),
            F.sum(F.when(~is_period_start, F.col("worth"))).alias("closing_value"),
            *[
                total(F.when(~is_period_start, F.col(name))).alias(name)
                for name in ("paid_in", "paid_out")
            ],
        )
    )
    opening = F.col("opening_value")
    closing = F.col("closing_value")
    breakdown = period_totals.filter(opening.isNotNull() | closing.isNotNull()).select(
        "period_end",
        *POSITION_KEYS,
        "period_start",
        F.when(opening.isNull(), "new")
        .when(closing.isNull(), "gone")
        .otherwise("held")
        .alias("presence"),
        coalesce_zero(opening).cast(TOTAL).alias("opening_value"),
        coalesce_zero(closing).cast(TOTAL).alias("closing_value"),
        "paid_in",
        "paid_out",
    )
    return breakdown.withColumn(
        "gain", closing - opening - F.col("paid_in") + F.col("paid_out")
    )


def quarterly_flows(entries: DataFrame) -> DataFrame:
    """Return each fund's quarterly calls, payouts and cumulative net cash to investors, filling in inactive quarters."""
    by_quarter = (
        dated_cash(entries)
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_id", F.trunc("trade_date", "quarter").alias("active_quarter"))
    )
    quarterly_totals = by_quarter.agg(
        total("paid_in").alias("paid_in"),
        total("paid_out").alias("paid_out"),
        F.count_distinct("owner_id").alias("owners"),
    )
    fund_window = Window.partitionBy("entity_id").orderBy("active_quarter")
    quarter_ranges = quarterly_totals.withColumns(
        {
            "net_to_date": F.sum(F.col("paid_out") - F.col("paid_in")).over(
                fund_window
            ),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("active_quarter").over(fund_window), -3),
                "active_quarter",
            ),
        }
    )
    quarter_sequence = F.sequence(
        "active_quarter", "quiet_until", F.expr("INTERVAL 3 MONTH")
    )
    is_active = F.col("quarter_start") == F.col("active_quarter")
    return quarter_ranges.withColumn(
        "quarter_start", F.explode(quarter_sequence)
    ).select(
        "entity_id",
        "quarter_start",
        *[
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in ("paid_in", "paid_out", "owners")
        ],
        "net_to_date",
    )
