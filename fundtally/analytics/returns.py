"""Position performance metrics: internal rate of return (IRR) and multiples of paid-in capital."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.entries import PAYMENT_TYPES, PAYOUT_TYPES, signed_cash_amount
from fundtally.functions.instructions import has_ids
from fundtally.functions.money import safe_ratio, total
from fundtally.operators.keyed import attach
from fundtally.schemas import POSITION_KEYS

# Search bounds for the annual rate.
MIN_RATE = -0.9
MAX_RATE = 10.0

# Enough iterations to narrow the search interval to double precision.
_BISECTION_ITERATIONS = 56


def solve_rate(flows: Column) -> Column:
    """Solve for the annual rate at which the cash flows have a net future value of zero at the end date.

    Each flow is a struct of (`years` before the end date, `amount`). Returns null unless the net future
    value has opposite signs at the two search bounds. Bisection runs on the log of the growth factor
    and is vectorized across all positions in a batch.
    """
    log_bounds = (math.log1p(MIN_RATE), math.log1p(MAX_RATE))
    num_iterations = _BISECTION_ITERATIONS

    @F.arrow_udf("double")
    def bisect(position_flows: pa.Array) -> pa.Array:
        num_positions = len(position_flows)
        position_idx = np.repeat(
            np.arange(num_positions), position_flows.value_lengths().to_numpy()
        )
        years, amounts = (
            field.to_numpy() for field in position_flows.flatten().flatten()
        )
        max_years = np.zeros(num_positions)
        np.maximum.at(max_years, position_idx, years)

        def future_value_sign(log_growth: np.ndarray) -> np.ndarray:
            # Dividing by the oldest flow's compounding factor preserves the sign and prevents overflow.
            exponents = (
                log_growth[position_idx] * years
                - np.maximum(log_growth * max_years, 0)[position_idx]
            )
            return np.sign(
                np.bincount(position_idx, amounts * np.exp(exponents), num_positions)
            )

        low, high = (np.full(num_positions, bound) for bound in log_bounds)
        sign_at_low = future_value_sign(low)
        is_bracketed = sign_at_low * future_value_sign(high) < 0
        for _ in range(num_iterations):
            mid = (low + high) / 2
            root_is_above = future_value_sign(mid) == sign_at_low
            low = np.where(root_is_above, mid, low)
            high = np.where(root_is_above, high, mid)
        return pa.array(np.expm1(high), mask=~is_bracketed)

    return bisect(flows)


def position_irr(entries: DataFrame, holdings: DataFrame, as_of: date) -> DataFrame:
    """Compute each position's net gain and annualized IRR from its cash flows and its market value on `as_of`."""
    cash_amount = F.coalesce(
        signed_cash_amount(PAYOUT_TYPES),
        -signed_cash_amount([*PAYMENT_TYPES, "Transfer In"]),
    )
    ledger_flows = entries.filter(F.col("trade_date") <= as_of).select(
        *POSITION_KEYS,
        F.datediff(F.lit(as_of), "trade_date").alias("days"),
        cash_amount.alias("amount"),
        F.lit(True).alias("traded"),
    )
    closing_values = holdings.select(
        *POSITION_KEYS, F.lit(0), "market_value", F.lit(False)
    )
    daily_flows = (
        ledger_flows.union(closing_values)
        .filter(has_ids() & F.col("amount").isNotNull())
        .groupBy(*POSITION_KEYS, "days")
        .agg(F.sum("amount").alias("amount"), F.bool_or("traded").alias("traded"))
    )
    # Flows are netted per day, so the date range bounds the collected array even for the most active position.
    flow_struct = F.struct(
        (F.col("days") / 365).alias("years"),
        F.col("amount").cast("double").alias("amount"),
    )
    positions = daily_flows.groupBy(*POSITION_KEYS).agg(
        total("amount").alias("net_gain"),
        F.collect_list(F.when(F.col("amount") != 0, flow_struct)).alias("flows"),
        F.bool_or("traded").alias("traded"),
    )
    with_irr = positions.filter("traded").withColumn(
        "irr", solve_rate(F.sort_array("flows"))
    )
    return with_irr.select(
        *POSITION_KEYS, "net_gain", F.col("irr").isNotNull().alias("solved"), "irr"
    )


def multiples(holding_totals: DataFrame) -> DataFrame:
    """Compute distributions and total value to paid-in (DPI, TVPI) for each position from `adjusted_holding_totals`.

    `fund_total_multiple` is the TVPI across all of the firm's positions in the fund. Investors in the
    same fund earn similar returns, so a large deviation from it usually indicates a data error.
    """
    positions = holding_totals.select(
        *POSITION_KEYS,
        F.col("total_contributions").alias("paid_in"),
        "capital_returned",
        "market_value",
        (F.col("capital_returned") + F.col("market_value")).alias("total_value"),
    )
    fund_totals = positions.groupBy("entity_id").agg(
        total("total_value").alias("fund_value"), total("paid_in").alias("fund_paid")
    )
    ratios = {
        "returned_multiple": safe_ratio("capital_returned", "paid_in"),
        "total_multiple": safe_ratio("total_value", "paid_in"),
        "fund_total_multiple": safe_ratio("fund_value", "fund_paid"),
    }
    return (
        attach(positions, fund_totals, ["entity_id"])
        .withColumns(ratios)
        .drop("total_value", "fund_value", "fund_paid")
    )
