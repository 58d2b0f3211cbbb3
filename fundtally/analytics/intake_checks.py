"""Detect silent data loss in the daily run: gaps in export coverage and holdings dropped as trailer records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import is_unidentified
from fundtally.operators.ledger import LOOKBACK_DAYS
from fundtally.schemas import POSITION_KEYS
from fundtally.sources.holdings_responses import extract_holding_fields
from fundtally.sources.ledger_exports import USABLE, export_outcome


def feed_gaps(
    blocks: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the date ranges between each feed's first export and `as_of` that no usable export covers.

    An export covers its export date and the preceding lookback period, even if it has no rows. Files
    belong to the same feed if their names differ only in the export date.
    """
    coverage_days = lookback_days + 1
    feed = F.regexp_replace(
        "file_name", F.date_format("export_date", "yyyy'-?'MM'-?'dd"), F.lit("*")
    )
    usable_dates = F.sort_array(
        F.collect_set(F.when(export_outcome() == USABLE, F.col("export_date")))
    )
    feeds = (
        blocks.filter(F.col("export_date") <= as_of)
        .groupBy(feed.alias("feed"))
        .agg(
            F.min("export_date").alias("first_export"), usable_dates.alias("sound_days")
        )
    )
    # Pad both ends with a sentinel date that adds no coverage, so that every gap lies between two export dates.
    previous_dates = F.array_prepend(
        "sound_days", F.date_sub("first_export", coverage_days)
    ).alias("earlier")
    next_dates = F.array_append(
        "sound_days", F.lit(as_of + timedelta(coverage_days))
    ).alias("later")
    gaps = feeds.select(
        "feed", F.inline(F.arrays_zip(previous_dates, next_dates))
    ).select(
        "feed",
        F.date_add("earlier", 1).alias("first_day"),
        F.date_sub("later", coverage_days).alias("last_day"),
        (F.datediff("later", "earlier") - coverage_days).alias("days"),
    )
    return gaps.filter(F.col("days") > 0)


def trailer_audit(results: DataFrame) -> DataFrame:
    """Return each result's last child, which the loader drops, and flag it as a holding if it has an id."""
    trailers = (
        results.filter(F.size("children") > 0)
        .withColumn("child", F.element_at("children", -1))
        .drop("children")
    )
    return extract_holding_fields(trailers).select(
        "response_id",
        "portfolio_id",
        "snapshot_date",
        "security_name",
        *POSITION_KEYS,
        "market_value",
        (~is_unidentified()).alias("is_holding"),
    )
