"""Open commitment exposure by advisor, family, fund and age."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.labels import OPEN
from fundtally.functions.money import safe_ratio, total
from fundtally.functions.text import normalize_group_name
from fundtally.operators.keyed import top_n_per_key
from fundtally.operators.report import line_reasons

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}


def exposure_rollup(funding: DataFrame) -> DataFrame:
    """Roll up the open positions from `position_funding` to the family, advisor and firm levels."""
    group_columns = {
        name: normalize_group_name(F.col("first_row")[name])
        for name in ("advisor", "top_owner")
    }
    totals = (
        funding.filter("is_open")
        .withColumns(group_columns)
        .rollup(*group_columns)
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("entity_id").alias("funds"),
            total("commitment").alias("commitment"),
            total("unfunded_capital").alias("unfunded"),
        )
    )
    level = (
        F.when(F.col("advisor").isNull(), "firm")
        .when(F.col("top_owner").isNull(), "advisor")
        .otherwise("family")
    )
    return totals.select(level.alias("level"), "*")


def top_unfunded(funding: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each fund's top N open `position_funding` rows by unfunded capital, with their share of the fund total."""
    unfunded_positions = funding.filter(
        F.col("is_open") & (F.col("unfunded_capital") > 0)
    )
    unfunded_positions = unfunded_positions.select(
        "entity_id", "owner_id", F.col("unfunded_capital").alias("unfunded")
    )
    fund_totals = unfunded_positions.groupBy("entity_id").agg(
        total("unfunded").alias("fund_unfunded")
    )
    ranked = top_n_per_key(
        unfunded_positions,
        ["entity_id"],
        [F.desc("unfunded"), "owner_id"],
        top_n,
        "place",
    )
    return ranked.join(fund_totals, "entity_id").select(
        "entity_id",
        "place",
        "owner_id",
        "unfunded",
        "fund_unfunded",
        safe_ratio("unfunded", "fund_unfunded").alias("share"),
    )


def open_aging(register: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open instructions by advisor, open reason and age band, measured from the instruction date."""
    age_days = F.datediff(F.lit(as_of), "instruction_date")
    band_cases = [
        F.when(age_days <= max_days, label) for label, max_days in AGE_BANDS.items()
    ]
    age_band = F.coalesce(
        *band_cases,
        F.when(age_days.isNull(), "unknown").otherwise(
            f"over {max(AGE_BANDS.values())}"
        ),
    )
    open_lines = line_reasons(register).filter(F.col("status") == OPEN)
    return open_lines.groupBy(
        normalize_group_name("advisor").alias("advisor"),
        "open_reason",
        age_band.alias("age_band"),
    ).agg(
        F.count("*").alias("instructions"),
        total("original_commitment").alias("commitment"),
        F.max(age_days).alias("oldest_days"),
    )
