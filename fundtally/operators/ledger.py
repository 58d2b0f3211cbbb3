"""Deduplicate, version and validate delivered ledger rows.

Exports overlap and entries are restated, so a transaction is delivered many times. Its current
version is the one with the latest posted date, regardless of arrival order. All rows with a null id
are treated as one transaction.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.entries import (
    NETTED_TYPES,
    has_type,
    latest_version,
    posting_rank,
    with_cancellations,
)
from fundtally.functions.instructions import has_ids
from fundtally.functions.text import WHITE_SPACE
from fundtally.operators.keyed import first_per_key
from fundtally.operators.ordered import OrderedGroups
from fundtally.schemas import ENTRY_COLUMNS, TOTAL, VERSION_COLUMNS

# Each daily export includes this many previous days, to capture late-booked entries.
LOOKBACK_DAYS = 5

_DELIVERY_ORDER = OrderedGroups(["txn_id"], ["src_order"])


def dedupe_latest(
    deliveries: DataFrame, tiebreakers: Sequence[str] = ("src_order",)
) -> DataFrame:
    """Return the current version of each transaction, breaking ties by `tiebreakers` in descending order."""
    return first_per_key(
        deliveries,
        ["txn_id"],
        [F.desc_nulls_first("posted_date"), *map(F.desc, tiebreakers)],
    )


def filter_types(entries: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the entries of the given types. Matching is case- and whitespace-sensitive."""
    return entries.filter(has_type(*types))


def filter_lookback(
    df: DataFrame, date_column: str, as_of: date, days: int
) -> DataFrame:
    """Return the rows dated from `days` days before `as_of` through `as_of`, inclusive."""
    return df.filter(F.col(date_column).between(as_of - timedelta(days), as_of))


def current_entries_between(
    deliveries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the current entries traded in a recent date range, inclusive.

    Deduplication runs before the trade date filter; otherwise an entry restated to an earlier date would
    reappear through its old version. Rows posted before every row in the range cannot supersede any of
    them, so they are filtered out first to keep older ledger data out of the shuffle.
    """
    posted_date = F.col("posted_date")
    in_period = F.col("trade_date").between(start_date, end_date)
    min_posted_date = deliveries.filter(in_period).agg(F.min(posted_date)).scalar()
    return dedupe_latest(
        deliveries.filter(posted_date.isNull() | (posted_date >= min_posted_date))
    ).filter(in_period)


def recent_entries(
    deliveries: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the current entries traded in the lookback period ending on `as_of`, with their age in days."""
    recent = current_entries_between(deliveries, as_of - timedelta(days), as_of)
    return recent.select(
        *ENTRY_COLUMNS, F.datediff(F.lit(as_of), "trade_date").alias("days_old")
    )


def compact_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the current version of each transaction, with its delivery count and first export date."""
    return (
        deliveries.groupBy("txn_id")
        .agg(
            latest_version([*VERSION_COLUMNS, "src_order"]).alias("current"),
            F.count("*").alias("deliveries"),
            F.min("export_date").alias("first_export"),
        )
        .select("txn_id", "current.*", "deliveries", "first_export")
    )


def union_transactions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the history and the batch, flagging batch rows with `from_batch`."""
    return history.withColumn("from_batch", F.lit(False)).unionByName(
        batch.withColumn("from_batch", F.lit(True)), allowMissingColumns=True
    )


def upsert_transactions(
    versions: DataFrame, tiebreakers: Sequence[str] = ("src_order",)
) -> DataFrame:
    """Upsert the `from_batch` rows into the stored rows, returning one row per transaction with the `action` taken.

    The input comes from `union_transactions`, or from a bucketed table containing both, which avoids the shuffle.
    """
    merged = versions.groupBy("txn_id").agg(
        latest_version(
            [*VERSION_COLUMNS, "src_order", "from_batch"], ["from_batch", *tiebreakers]
        ).alias("winner"),
        latest_version(VERSION_COLUMNS, tiebreakers, among=~F.col("from_batch")).alias(
            "stored"
        ),
        F.bool_or("from_batch").alias("delivered"),
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(~F.col("delivered"), "untouched")
        .when(~F.col("winner.from_batch"), "stale")
        .when(
            F.col("winner").dropFields("src_order", "from_batch") == F.col("stored"),
            "repeated",
        )
        .otherwise("updated")
    )
    return merged.select("txn_id", "winner.*", action.alias("action")).drop(
        "from_batch"
    )


def version_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each transaction, with validity ranges based on export dates.

    A delivery starts a new version if it differs from the current version and is posted no earlier.
    Duplicate deliveries, and stale versions that arrive after their correction, are ignored.
    """
    return _DELIVERY_ORDER.process(
        deliveries.filter(F.col("txn_id").isNotNull()), _versions
    )


def _versions(deliveries: DataFrame) -> DataFrame:
    content = F.struct(*VERSION_COLUMNS)
    candidate = F.struct(
        posting_rank().alias("rank"), "src_order", content.alias("content")
    )
    is_new_version = (posting_rank() >= F.col("in_force.rank")) & (
        content != F.col("in_force.content")
    )
    versions = (
        deliveries.transform(_DELIVERY_ORDER.running, "in_force", F.max, candidate)
        .filter(F.col("in_force").isNull() | is_new_version)
        .withColumn(
            "value_change",
            (F.col("value") - F.col("in_force.content.value")).cast(TOTAL),
        )
        .transform(_DELIVERY_ORDER.running, "earlier_versions", F.sum, F.lit(1))
        .transform(
            _DELIVERY_ORDER.running,
            "successor",
            F.min,
            F.struct("src_order", "export_date"),
            backwards=True,
        )
    )
    return versions.select(
        *ENTRY_COLUMNS,
        (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int").alias("version_no"),
        F.col("export_date").alias("valid_from"),
        F.col("successor.export_date").alias("valid_to"),
        "value_change",
    )


def _is_misspelt_type() -> Column:
    known_types = with_cancellations(list(NETTED_TYPES.values()))
    normalized_type = F.translate(F.lower("type"), WHITE_SPACE, "")
    return ~has_type(*known_types) & normalized_type.isin(
        [name.lower().replace(" ", "") for name in known_types]
    )


def with_validation_errors(deliveries: DataFrame) -> DataFrame:
    """Add `problems`, an array of errors that would cause the reconciliation to drop, merge or miscount the row.

    The column is null for valid rows.
    """
    checks = {
        **{
            f"no_{name}": F.col(name).isNull()
            for name in ("txn_id", "posted_date", "trade_date", "type", "value")
        },
        "no_position": ~has_ids(),
        "no_return_of_capital": has_type("Distribution")
        & F.col("return_of_capital").isNull(),
        "misspelt_type": _is_misspelt_type(),
    }
    errors = F.array(
        *[
            F.when(failed, error_code).otherwise("")
            for error_code, failed in checks.items()
        ]
    )
    return deliveries.withColumn(
        "problems", F.when(F.greatest(*checks.values()), F.array_remove(errors, ""))
    )
