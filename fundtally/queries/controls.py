"""Reconciliation controls: find discrepancies between the sources and their impact on the report.

When `day` is given, only ledger rows delivered by that date are used. Otherwise the full ledger is used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtally.analytics import controls, follow_up, register_checks
from fundtally.analytics.cancellations import match_cancellations
from fundtally.queries.defaults import CLOSING_DAY
from fundtally.session import materialize
from fundtally.sources.book import InputTables, DeskHabits
from fundtally.sources.register_workbooks import prepare_register, union_register


def position_coverage(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Show whether each position appears in the register, the holdings and the ledger.

    The report is driven by the register, so it omits 'unregistered' positions entirely.
    """
    tables = InputTables(spark, data_dir)
    return controls.position_coverage(
        tables.register,
        tables.holdings(day or CLOSING_DAY),
        tables.entries_known_on(day),
    )


def contribution_breaks(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """List positions whose ledger totals do not reconcile with the contributions and returns in the holdings.

    The tolerance is one dollar. `has_transfers` flags positions whose ledger totals are expected to fall short.
    """
    tables = InputTables(spark, data_dir)
    return controls.contribution_breaks(
        tables.entries_known_on(day), tables.holdings(day or CLOSING_DAY)
    )


def commitment_breaks(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """List positions whose commitment differs between the register and the platform.

    The report treats the register as the source of truth, so unfunded capital is shown for both sources.
    """
    tables = InputTables(spark, data_dir)
    return controls.commitment_breaks(
        tables.register, tables.holdings(day), tables.adjustments
    )


def funded_flag_conflicts(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """List positions whose funded flag is inconsistent with the amount paid.

    The flag is maintained manually and alone determines whether a position is Open or Closed.
    """
    tables = InputTables(spark, data_dir)
    return controls.funded_flag_conflicts(
        tables.register, tables.holdings(day), tables.adjustments
    )


def missing_transfer_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfers with no matching adjustment, and adjustments with no matching transfer.

    Without its adjustment, a transferred position appears to owe capital that it has already paid.
    """
    tables = InputTables(spark, data_dir)
    return controls.missing_transfer_adjustments(tables.entries, tables.adjustments)


def report_fanout_audit(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Measure the extra rows and commitments that duplicate join keys add to the report.

    These rows are double-counted when a report column is summed.
    """
    tables = InputTables(spark, data_dir)
    return controls.fanout_audit(
        tables.register, tables.holdings(day), tables.adjustments
    )


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the entry it reverses, if any.

    The match is the most recent earlier unreversed entry with the same position, type and absolute amount.
    """
    return match_cancellations(InputTables(spark, data_dir).entries)


def missed_capital_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capital calls that a position missed but most of the fund's investors paid.

    Either the owner failed to pay, or the entry was reversed, lost or booked with the wrong ID, type or date.
    """
    return follow_up.missed_calls(InputTables(spark, data_dir).entries)


def sale_instruction_status(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Show the status of each sell or liquidate instruction, with the amounts sold since and still remaining.

    The report only tracks capital inflows, so a stalled exit would otherwise go unnoticed.
    """
    tables = InputTables(spark, data_dir)
    return follow_up.sale_status(
        tables.register,
        tables.entries_known_on(day),
        tables.holdings(day or CLOSING_DAY),
    )


def report_status_changes(
    spark: SparkSession, data_dir: str, habits: DeskHabits | None = None
) -> DataFrame:
    """Compare the statuses in the stored register with those in the desks' newer workbooks.

    Returns one row per family and instrument that was 'opened', 'closed', 'added' or 'removed'.
    """
    tables = InputTables(spark, data_dir, habits)
    workbook_register = materialize(
        union_register(prepare_register(tables.register_blocks))
    )
    return register_checks.status_changes(tables.register, workbook_register)
