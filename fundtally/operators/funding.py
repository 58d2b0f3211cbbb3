"""Reconcile commitments against called and returned capital.

`holdings` is always a single snapshot. In the report, an instruction fans out to one row per
holding and adjustment of its position; `position_funding` counts each of them once instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids, is_unidentified
from fundtally.functions.money import (
    add_prior_capital,
    coalesce_zero,
    total,
    unfunded_capital,
)
from fundtally.operators.keyed import attach, attach_every, hot_key_condition
from fundtally.operators.register import any_unfunded, sum_commitments
from fundtally.schemas import POSITION_KEYS

FUNDING_COLUMNS = [
    "original_commitment",
    "total_contributions",
    "capital_returned",
    "unfunded_capital",
    "market_value",
]
HOLDING_AMOUNT_COLUMNS = ["market_value", "total_contributions", "capital_returned"]


def join_holdings(
    df: DataFrame, holdings: DataFrame, join: Callable = attach_every
) -> DataFrame:
    """Left join the platform's amounts on position, producing one row per matching holding."""
    return join(
        df, holdings.select(*POSITION_KEYS, *HOLDING_AMOUNT_COLUMNS), POSITION_KEYS
    )


def join_transfer_adjustments(
    df: DataFrame, adjustments: DataFrame, join: Callable = attach_every
) -> DataFrame:
    """Left join pre-transfer calls and returns on position, producing one row per matching adjustment."""
    return join(
        df,
        adjustments.select(*POSITION_KEYS, "prior_calls", "prior_returned"),
        POSITION_KEYS,
    )


def _with_prior_capital(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "total_contributions": add_prior_capital(
                "total_contributions", "prior_calls"
            ),
            "capital_returned": add_prior_capital("capital_returned", "prior_returned"),
        }
    ).drop("prior_calls", "prior_returned")


def _compute_unfunded_capital(df: DataFrame, commitment_column: str) -> DataFrame:
    unfunded = unfunded_capital(
        commitment_column, "total_contributions", "capital_returned"
    )
    return _with_prior_capital(df).withColumn("unfunded_capital", unfunded)


def with_unfunded_capital(
    df: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Add `unfunded_capital`, computed from each row's own commitment and position-level amounts."""
    # A single skew check on the union usually rules out hot keys in both tables, avoiding a check per table.
    keys = holdings.select(POSITION_KEYS).union(adjustments.select(POSITION_KEYS))
    join = attach if hot_key_condition(keys, POSITION_KEYS) is None else attach_every
    with_holdings = join_holdings(df, holdings, join)
    return _compute_unfunded_capital(
        join_transfer_adjustments(with_holdings, adjustments, join),
        "original_commitment",
    )


def fill_unidentified_amounts(df: DataFrame) -> DataFrame:
    """Fill null unfunded capital and market value with 0 for rows that the platform cannot identify yet."""
    return df.withColumns(
        {
            name: F.when(is_unidentified(), coalesce_zero(name)).otherwise(F.col(name))
            for name in ("unfunded_capital", "market_value")
        }
    )


def position_totals(
    df: DataFrame, amount_columns: list[str], count_column: str
) -> DataFrame:
    """Sum the amount columns and count the rows for each identified position."""
    totals = [total(name).alias(name) for name in amount_columns]
    return (
        df.filter(has_ids())
        .groupBy(*POSITION_KEYS)
        .agg(F.count("*").alias(count_column), *totals)
    )


def adjusted_holding_totals(holdings: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Sum the holdings of each identified position, registered or not, and add pre-transfer capital."""
    adjustment_totals = position_totals(
        adjustments, ["prior_calls", "prior_returned"], "adjustment_count"
    )
    holding_totals = position_totals(holdings, HOLDING_AMOUNT_COLUMNS, "holding_count")
    return _with_prior_capital(
        holding_totals.join(adjustment_totals, POSITION_KEYS, "left")
    )


def position_funding(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return one row per identified register position, aggregating each source before joining to avoid fan-out.

    `holding_count` is null if the platform does not hold the position. `first_row` contains the
    advisor and family from the position's first instruction.
    """
    register_totals = (
        register.filter(has_ids())
        .groupBy(*POSITION_KEYS)
        .agg(
            sum_commitments().alias("commitment"),
            any_unfunded().alias("is_open"),
            F.min_by(F.struct("advisor", "top_owner"), "src_order").alias("first_row"),
        )
    )
    holding_totals = position_totals(
        holdings,
        [*HOLDING_AMOUNT_COLUMNS, "total_commitments", "inception_unfunded"],
        "holding_count",
    )
    adjustment_totals = position_totals(
        adjustments, ["prior_calls", "prior_returned"], "adjustment_count"
    )
    return _compute_unfunded_capital(
        register_totals.join(holding_totals, POSITION_KEYS, "left").join(
            adjustment_totals, POSITION_KEYS, "left"
        ),
        "commitment",
    )


def with_fanout(
    df: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Add `fanout`, the number of report rows each row would produce, without generating those rows."""
    tagged_keys = holdings.select(
        *POSITION_KEYS, F.lit(True).alias("held")
    ).unionByName(adjustments.select(*POSITION_KEYS, F.lit(False).alias("held")))
    counts = tagged_keys.groupBy(*POSITION_KEYS).agg(
        F.count_if("held").alias("holding_count"),
        F.count_if(~F.col("held")).alias("adjustment_count"),
    )
    return attach(df, counts, POSITION_KEYS).withColumns(
        {
            "holding_count": coalesce_zero("holding_count"),
            "adjustment_count": coalesce_zero("adjustment_count"),
            "fanout": F.greatest("holding_count", F.lit(1))
            * F.greatest("adjustment_count", F.lit(1)),
        }
    )
