"""Ingest and audit landed files: ledger exports, register workbooks and holdings responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtally.analytics.intake_checks import feed_gaps, trailer_audit
from fundtally.plans import intake
from fundtally.plans.position_figures import upsert_holdings, initialize_figures
from fundtally.quarters import previous_quarter_end
from fundtally.queries.defaults import LANDING_DAY
from fundtally.session import new_scratch_dir
from fundtally.sinks.tables import replace_table
from fundtally.sources.book import InputTables, DeskHabits
from fundtally.sources.holdings_responses import (
    current_holdings,
    job_outcomes,
    parse_responses,
    results,
)
from fundtally.sources.register_workbooks import (
    layout_findings,
    prepare_adjustments,
    rejected_cells,
)
from fundtally.sources.workbooks import scan_workbooks, workbook_cells


def ledger_export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load transactions from the valid ledger workbooks, each with its source file and row number.

    Other files are quarantined. Rerunning with the same `output` loads only new files.
    """
    return intake.load_ledger_exports(
        InputTables(spark, data_dir).ledger_exports,
        output or new_scratch_dir(spark, "exports"),
    )


def ledger_export_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each ledger workbook as usable, empty or broken, and flag duplicates of earlier files."""
    return intake.audit_ledger_exports(
        InputTables(spark, data_dir).ledger_exports,
        output or new_scratch_dir(spark, "exports"),
    )


def ledger_feed_gaps(
    spark: SparkSession, data_dir: str, day: date = LANDING_DAY
) -> DataFrame:
    """List the dates in each ledger feed that no valid export covers, so that they can be requested again.

    Each export has a lookback of only five days. If files are corrupt or missing for longer than that,
    the entries in the gap are never delivered.
    """
    return feed_gaps(scan_workbooks(InputTables(spark, data_dir).ledger_exports), day)


def register_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in every sheet of the register workbooks, regardless of layout.

    Returns one row per cell, with its coordinates and header, for debugging files that fail to load.
    """
    return workbook_cells(
        scan_workbooks(InputTables(spark, data_dir).register_workbooks)
    )


def register_workbook_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    habits: DeskHabits | None = None,
) -> DataFrame:
    """Validate the sheets and headers of each register workbook, and count the rows of those that pass."""
    return intake.audit_register_workbooks(
        InputTables(spark, data_dir, habits),
        output or new_scratch_dir(spark, "registers"),
    )


def register_layout_drift(
    spark: SparkSession, data_dir: str, habits: DeskHabits | None = None
) -> DataFrame:
    """Find register columns that a renamed or removed header, or the 1904 date system, would silently corrupt.

    Returns one row per file, sheet and header flagged as 'missing', 'reworded', 'unknown' or 'dates_1904', with
    the number of rows affected. Use it to decide which `DeskHabits` to pass to the other jobs.
    """
    return layout_findings(InputTables(spark, data_dir, habits).register_blocks)


def register_prepare(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    habits: DeskHabits | None = None,
) -> DataFrame:
    """Build one typed register from the current and historical sheets of all accepted workbooks.

    Columns are matched by header, in any order. Missing optional columns are filled with defaults.
    """
    return intake.load_registers(
        InputTables(spark, data_dir, habits),
        output or new_scratch_dir(spark, "registers"),
    )


def register_cell_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    habits: DeskHabits | None = None,
) -> DataFrame:
    """Report the IDs, amounts and dates in the desks' workbooks that cannot be parsed.

    The load silently converts these cells to null.
    """
    rejects = rejected_cells(InputTables(spark, data_dir, habits).register_blocks)
    return replace_table(rejects, output or new_scratch_dir(spark, "rejects"))


def transfer_adjustment_load(
    spark: SparkSession, data_dir: str, habits: DeskHabits | None = None
) -> DataFrame:
    """Load pre-transfer capital calls and returns from the accepted register workbooks."""
    return prepare_adjustments(InputTables(spark, data_dir, habits).register_blocks)


def holdings_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten every holdings result into typed rows.

    Responses that are neither a result nor a job status are quarantined with their bodies.
    """
    return intake.load_holdings(
        InputTables(spark, data_dir).responses,
        output or new_scratch_dir(spark, "holdings"),
    )


def holdings_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and poll count of each holdings request.

    The outcome is 'completed', 'failed', 'http_error', 'bad_body' or, after 30 polls, 'unfinished'.
    """
    return job_outcomes(parse_responses(InputTables(spark, data_dir).responses))


def holdings_trailer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the last child of every holdings result, and whether it is actually a holding.

    The last child is always dropped as a trailer record, so a position is lost if the platform sent no trailer.
    """
    return trailer_audit(
        results(parse_responses(InputTables(spark, data_dir).responses))
    )


def holdings_current_snapshot(
    spark: SparkSession, data_dir: str, day: date = LANDING_DAY
) -> DataFrame:
    """Build the holdings snapshot for `day` from the latest result of each portfolio.

    A result may be up to seven days old, so one failed request does not leave a portfolio empty.
    """
    return current_holdings(InputTables(spark, data_dir).responses, day)


def holdings_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    day: date = LANDING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Seed each position's amounts from the previous quarter end, then upsert the landed holdings for `day`.

    Each position is marked 'inserted', 'updated', 'unchanged' or, if it has no incoming data, 'carried'.
    """
    tables = InputTables(spark, data_dir)
    root = output or new_scratch_dir(spark, "figures")
    initialize_figures(tables.holdings(previous_quarter_end(day)), root)
    return upsert_holdings(current_holdings(tables.responses, day), root)
