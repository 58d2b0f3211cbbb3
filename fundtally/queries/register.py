"""Queries over the stored register's instructions, subscriptions and positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.analytics import clusters, pending, register_checks
from fundtally.operators import register as instructions
from fundtally.operators import report
from fundtally.operators.funding import FUNDING_COLUMNS, with_unfunded_capital
from fundtally.queries.defaults import CLOSING_DAY
from fundtally.schemas import POSITION_KEYS
from fundtally.session import new_scratch_dir
from fundtally.sinks.tables import replace_table
from fundtally.sources.book import InputTables


def register_pending_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the instructions and write them partitioned by stage: pending or received by the platform."""
    classified_df = instructions.classify_instructions(
        InputTables(spark, data_dir).register
    )
    staged_df = classified_df.withColumn(
        "stage", F.when(F.col("pending"), "pending").otherwise("received")
    )
    return replace_table(
        staged_df, output or new_scratch_dir(spark, "instructions"), ["stage"]
    ).drop("stage")


def subscription_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval date of each new position, keyed by IDs or, for pending positions, by names.

    If a position has several dates, the first in register order is used, which may not be the earliest.
    """
    register_df = InputTables(spark, data_dir).register
    return instructions.union_subscription_dates(
        instructions.subscription_dates_by_id(register_df),
        instructions.subscription_dates_by_name(register_df),
    )


def subscription_date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each instruction's subscription date and record whether it matched by ID or by name."""
    register_df = InputTables(spark, data_dir).register
    return (
        report.report_lines(register_df)
        .transform(
            report.attach_subscription_by_id,
            instructions.subscription_dates_by_id(register_df),
        )
        .transform(
            report.attach_subscription_by_name,
            instructions.subscription_dates_by_name(register_df),
        )
        .select("src_order", "subscription_date", "found_by")
    )


def consolidate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the instructions to one row per position, with its total commitment and latest buy."""
    return instructions.consolidate_positions(InputTables(spark, data_dir).register)


def consolidated_unfunded(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Compute unfunded capital from each position's total commitment rather than per instruction.

    Unlike the report, this avoids subtracting contributions again for every top-up.
    """
    tables = InputTables(spark, data_dir)
    positions_df = instructions.consolidate_positions(tables.register)
    funding_df = with_unfunded_capital(
        positions_df, tables.holdings(day), tables.adjustments
    )
    return funding_df.select(
        "first_order",
        "pending",
        *POSITION_KEYS,
        "top_owner",
        "instrument",
        *FUNDING_COLUMNS
    )


def register_duplicate_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate instructions, which overstate commitments."""
    return register_checks.duplicate_instructions(InputTables(spark, data_dir).register)


def register_fund_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List instructions whose fund ID and instrument name refer to different funds.

    The report joins on ID, so these rows show another position's figures or none at all.
    """
    tables = InputTables(spark, data_dir)
    return register_checks.fund_id_conflicts(tables.register, tables.snapshots)


def open_status_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Open instruction to the register row whose funded flag keeps it open.

    That flag is the one to correct if the instruction should be closed, and it is often on someone else's row.
    """
    return register_checks.open_causes(InputTables(spark, data_dir).register)


def open_status_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instructions into investments (connected components over shared IDs and names) and flag open ones.

    The report propagates a status by only one hop; this shows the result of propagating it transitively.
    """
    return clusters.investment_clusters(InputTables(spark, data_dir).register)


def owner_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster legal owners into households (connected components over shared accounts and family IDs).

    Multiple family IDs in a household indicate that the register splits it or confuses it with another.
    """
    return clusters.owner_households(InputTables(spark, data_dir).register)


def pending_now_held(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Suggest IDs for pending instructions that already appear in the platform's holdings.

    The report shows no paid-in capital for a row until it has IDs.
    """
    tables = InputTables(spark, data_dir)
    return pending.pending_now_held(tables.register, tables.holdings(day))


def pending_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similarly named fund for each pending instruction.

    Names are compared by character trigrams, which tolerates typos and abbreviations.
    Instructions with no match that meets the similarity threshold are excluded.
    """
    tables = InputTables(spark, data_dir)
    return pending.name_candidates(tables.register, tables.snapshots)
