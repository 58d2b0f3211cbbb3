"""Maintain the ledger history and aggregate it per position."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.operators import activity, ledger
from fundtally.plans import intake, ledger_history
from fundtally.plans.activity_store import ActivityStore, backfill_activity
from fundtally.quarters import quarter_ends
from fundtally.queries.defaults import CLOSING_DAY, OPENING_DAY
from fundtally.schemas import ENTRY_COLUMNS
from fundtally.session import new_scratch_dir
from fundtally.sinks.tables import replace_table
from fundtally.sources.book import InputTables


def ledger_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the landed ledger workbooks into the history and return one current row per transaction.

    The platform only exports the last few days, so the stored history is the only complete ledger.
    `origin` indicates whether the current version came from the opening history or from an export.
    """
    tables = InputTables(spark, data_dir)
    root = output or new_scratch_dir(spark, "ledger")
    entries = ledger_history.refresh_ledger(
        tables.ledger_exports, root, tables.opening_history
    )
    return entries.select(*ENTRY_COLUMNS, "origin")


def ledger_history_store(
    spark: SparkSession,
    data_dir: str,
    day: date = CLOSING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Archive all deliveries in overlapping mid-month and month-end loads, and return totals per export date.

    The archive is append-only and holds every delivered row exactly once, so any past state
    of the ledger can be rebuilt from it.
    """
    deliveries = InputTables(spark, data_dir).deliveries
    root = output or new_scratch_dir(spark, "history")
    export_date = F.col("export_date")
    ledger_history.write_history(
        deliveries.filter(export_date <= day.replace(day=15)), root
    )
    ledger_history.write_history(
        deliveries.filter(export_date >= day.replace(day=1)), root
    )
    return ledger_history.daily_volumes(ledger_history.scan_history(spark, root))


def ledger_history_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the current version of each transaction, with its delivery count.

    Most delivered rows are duplicates, so the compacted table is much cheaper to query.
    """
    compacted = ledger.compact_deliveries(InputTables(spark, data_dir).deliveries)
    return replace_table(compacted, output or new_scratch_dir(spark, "compacted"))


def ledger_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    day: date = CLOSING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Seed the ledger with deliveries before `day`, upsert the rest as one batch, and return the outcome.

    Each transaction is marked 'inserted', 'updated', 'repeated', 'stale' (the batch contained an older
    version) or 'untouched'.
    """
    deliveries = InputTables(spark, data_dir).deliveries
    root = output or new_scratch_dir(spark, "upserted")
    ledger_history.open_entries(deliveries.filter(F.col("export_date") < day), root)
    return ledger_history.upsert_batch(
        deliveries.filter(F.col("export_date") >= day), root
    ).drop("src_order")


def ledger_lookback(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """List the current entries traded on `day` or in the five days before it.

    This is the lookback window that each daily run requests again from the platform.
    """
    return ledger.recent_entries(InputTables(spark, data_dir).deliveries, day)


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every transaction, with the range of exports over which it was current.

    Use it to explain why an amount in an earlier report differs from today's.
    """
    return ledger.version_history(InputTables(spark, data_dir).deliveries)


def ledger_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split deliveries into valid and invalid rows, and list the validation errors of each invalid row.

    The reconciliation does not fail on a missing ID or a misspelled type; it silently produces wrong totals.
    """
    return intake.validate_deliveries(
        InputTables(spark, data_dir).deliveries,
        output or new_scratch_dir(spark, "validated"),
    )


def ledger_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each position's current entries by type, excluding income-only distributions."""
    return activity.totals_by_type(
        activity.counted_entries(InputTables(spark, data_dir).entries)
    )


def ledger_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot gross and cancelled totals to one row per position and one column per type."""
    return activity.pivot_types(ledger_totals_by_type(spark, data_dir))


def position_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's totals net of cancellations, its last trade dates and its transfer types.

    Each net total is the absolute value of the signed sum of that type's entries, minus cancellations,
    floored at zero.
    """
    return activity.position_activity(InputTables(spark, data_dir).entries)


def position_activity_incremental(
    spark: SparkSession,
    data_dir: str,
    day: date = CLOSING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Write the position summary as of the start of the month, then return the changes from later deliveries.

    Only the positions affected by those deliveries are recomputed, and only the ones that changed
    are returned, marked 'inserted', 'updated' or 'deleted'.
    """
    deliveries = InputTables(spark, data_dir).deliveries
    store = ActivityStore(spark, output or new_scratch_dir(spark, "activity"))
    month_start = day.replace(day=1)
    is_new = F.col("export_date") >= month_start
    store.apply(deliveries.filter(~is_new), month_start.toordinal() - 1)
    store.apply(deliveries.filter(is_new), day.toordinal())
    return store.changes(day.toordinal())


def position_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    day: date = CLOSING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Backfill a point-in-time position summary for every past quarter end, using only rows delivered by then.

    Later corrections never alter a snapshot, so it reflects the data available to the firm at the time.
    """
    root = output or new_scratch_dir(spark, "backfill")
    return backfill_activity(
        InputTables(spark, data_dir).deliveries, quarter_ends(OPENING_DAY, day), root
    )
