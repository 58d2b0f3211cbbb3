"""Check that instructions were executed and capital calls were paid.

Entries are aggregated by day before any window function is applied, so the date range bounds window partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtally.analytics.cancellations import without_reversals
from fundtally.functions.entries import signed_cash_amount, has_type, with_cancellations
from fundtally.functions.instructions import LIQUIDATION, has_ids, is_sale
from fundtally.functions.money import TOLERANCE, coalesce_zero
from fundtally.operators.funding import position_totals
from fundtally.operators.keyed import attach
from fundtally.operators.ledger import filter_types
from fundtally.schemas import POSITION_KEYS, TOTAL
from fundtally.session import materialize

# Minimum number of positions that must pay a fund on the same day for it to count as a capital call.
MIN_PAYERS = 3


def attach_later_trades(
    instructions: DataFrame, entries: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Enrich each instruction with its position's trades of the given types on or after the instruction date.

    Adds `first_trade`, the earliest trade date, and `traded`, the cash amount net of cancellations.
    Instruction and trade dates are unioned into one timeline to avoid a range join with the entries.
    """
    trades = filter_types(entries, with_cancellations(types)).select(
        *POSITION_KEYS,
        F.col("trade_date").alias("day"),
        has_type(*types).alias("is_trade"),
        signed_cash_amount(types).alias("cash"),
    )
    instruction_dates = instructions.select(
        *POSITION_KEYS, F.col("instruction_date").alias("day"), "instruction_date"
    )
    timeline = trades.unionByName(instruction_dates, allowMissingColumns=True).filter(
        has_ids()
    )
    daily_activity = timeline.groupBy(*POSITION_KEYS, "day").agg(
        F.bool_or("is_trade").alias("has_trade"),
        F.sum("cash").alias("cash"),
        F.max("instruction_date").alias("instruction_date"),
    )
    lookahead_window = Window.partitionBy(*POSITION_KEYS).orderBy(
        F.desc_nulls_last("day")
    )
    later_trades = daily_activity.select(
        *POSITION_KEYS,
        "instruction_date",
        F.min(F.when(F.col("has_trade"), F.col("day")))
        .over(lookahead_window)
        .alias("first_trade"),
        F.sum("cash").over(lookahead_window).alias("traded"),
    )
    return attach(
        instructions,
        later_trades.filter(F.col("instruction_date").isNotNull()),
        [*POSITION_KEYS, "instruction_date"],
    )


def _aggregate_sales_by_instruction_day(
    instructions: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate each position's unreversed sales from each sell instruction date up to, but excluding, the next."""
    instruction_dates = instructions.groupBy(*POSITION_KEYS, "instruction_date").agg(
        F.min("src_order").alias("first_of_day")
    )
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("instruction_date")
    is_in_later_period = F.col("first_trade") >= F.lead("instruction_date").over(
        position_window
    )
    return attach_later_trades(
        instruction_dates, without_reversals(entries, ["Sell"]), ["Sell"]
    ).withColumns(
        {
            "first_trade": F.when(is_in_later_period, None).otherwise(
                F.col("first_trade")
            ),
            "traded": F.greatest(
                coalesce_zero("traded")
                - coalesce_zero(F.lead("traded").over(position_window)),
                F.lit(0),
            ),
        }
    )


def sale_status(
    register: DataFrame, entries: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the execution status, proceeds and remaining value for each sell instruction with ids and a date.

    Sales count toward an instruction until the position's next sell instruction date. Fully reversed sales
    are ignored, and partial cancellations reduce the proceeds, floored at 0. A position's same-day instructions
    share their status, and the proceeds are attributed to the first of them in register order.
    """
    sell_instructions = register.filter(
        is_sale() & has_ids() & F.col("instruction_date").isNotNull()
    )
    with_sales = attach(
        sell_instructions,
        _aggregate_sales_by_instruction_day(sell_instructions, entries),
        [*POSITION_KEYS, "instruction_date"],
    )
    holding_totals = position_totals(holdings, ["market_value"], "holding_count")
    remaining_value = coalesce_zero("market_value")
    status = (
        F.when(F.col("first_trade").isNull(), "not_executed")
        .when(
            (F.col("transaction_type") == LIQUIDATION) & (remaining_value > TOLERANCE),
            "still_held",
        )
        .otherwise("executed")
    )
    return attach(with_sales, holding_totals, POSITION_KEYS).select(
        "src_order",
        *POSITION_KEYS,
        "transaction_type",
        "instruction_date",
        F.col("first_trade").alias("first_sale"),
        F.when(F.col("src_order") == F.col("first_of_day"), F.col("traded"))
        .otherwise(0)
        .cast(TOTAL)
        .alias("proceeds"),
        remaining_value.alias("remaining_value"),
        status.alias("status"),
    )


def _flag_capital_call_days(payments: DataFrame) -> DataFrame:
    """Return one row per fund and payment date, with an `is_call` flag and a running count of capital calls."""
    daily_counts = payments.groupBy("entity_id", "trade_date").agg(
        F.count("*").alias("payers"),
        F.count_if("is_first").alias("joining"),
        F.count_if(F.col("next_payment").isNull()).alias("leaving"),
    )
    cumulative_window = Window.partitionBy("entity_id").orderBy("trade_date")
    payers = F.col("payers")
    return (
        daily_counts.withColumn(
            "investors",
            F.sum(F.col("joining") - F.col("leaving")).over(cumulative_window)
            + F.col("leaving"),
        )
        .withColumn(
            "is_call", (payers >= MIN_PAYERS) & (payers * 2 > F.col("investors"))
        )
        .withColumn("call_no", F.count_if("is_call").over(cumulative_window))
        .drop("joining", "leaving")
    )


def missed_calls(entries: DataFrame) -> DataFrame:
    """Return the capital calls that each position missed between two of its contributions.

    A call is a day on which a majority of a fund's investors contributed; a position counts as an
    investor from its first contribution to its last. Calls are numbered per fund, so missed calls are
    the sequence gaps between consecutive payments, which avoids joining each position to every call.
    Fully reversed contributions do not count as payments.
    """
    unreversed_entries = without_reversals(entries, ["Contribution"])
    contributions = (
        filter_types(unreversed_entries, ["Contribution"])
        .select(*POSITION_KEYS, "trade_date")
        .dropna()
        .distinct()
    )
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("trade_date")
    window_columns = {
        "is_first": F.row_number().over(position_window) == 1,
        "next_payment": F.lead("trade_date").over(position_window),
    }
    payments = materialize(contributions.withColumns(window_columns))
    payment_days = materialize(_flag_capital_call_days(payments))

    gap_starts = payment_days.select(
        "entity_id", "trade_date", (F.col("call_no") + 1).alias("first_missed")
    )
    previous_call_no = (F.col("call_no") - F.col("is_call").cast("int")).alias(
        "last_missed"
    )
    gap_ends = payment_days.select(
        "entity_id", F.col("trade_date").alias("next_payment"), previous_call_no
    )
    calls = payment_days.filter("is_call").withColumnRenamed("trade_date", "call_date")
    return (
        payments.transform(attach, gap_starts, ["entity_id", "trade_date"])
        .transform(attach, gap_ends, ["entity_id", "next_payment"])
        .filter(F.col("first_missed") <= F.col("last_missed"))
        .select(
            *POSITION_KEYS,
            F.explode(F.sequence("first_missed", "last_missed")).alias("call_no"),
        )
        .transform(attach, calls, ["entity_id", "call_no"])
        .select(*POSITION_KEYS, "call_date", "payers", "investors")
    )
