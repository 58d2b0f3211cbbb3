"""Streaming queries, each of which runs until it has processed all available data in the input directory.

When rerun with the same `output`, a job resumes from its checkpoint there and processes only the files
that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from fundtally.files import to_glob_pattern
from fundtally.schemas import (
    LEDGER_SCHEMA,
    LEDGER_EXPORTS_SCHEMA,
    REGISTER_SCHEMA,
    RESPONSES_SCHEMA,
)
from fundtally.session import new_scratch_dir
from fundtally.sources.book import InputTables
from fundtally.sources.landed_files import export_files, response_files
from fundtally.streaming import holdings, ledger, register
from fundtally.streaming.jobs import (
    stream_table_in_batches,
    stream_landed_files,
    stream_table,
)


def _stream_deliveries(tables: InputTables) -> DataFrame:
    return stream_table(tables.spark, tables.path("ledger_entries"), LEDGER_SCHEMA)


def _stream_instructions(tables: InputTables) -> DataFrame:
    return stream_table(tables.spark, tables.path("register_rows"), REGISTER_SCHEMA)


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each transaction from a stream of ledger deliveries.

    Corrections are applied however late they arrive, and older versions arriving out of order are ignored.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "latest")
    deliveries_df = stream_table_in_batches(
        spark, tables.path("ledger_entries"), LEDGER_SCHEMA, output_dir
    )
    return ledger.latest_transactions(deliveries_df, output_dir).catch_up()


def stream_position_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the position summary from a stream of ledger deliveries and corrections.

    After each micro-batch the result equals `position_activity` over all rows received so far, so last
    dates can move backwards and positions can be deleted.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "activity")
    return ledger.position_activity(_stream_deliveries(tables), output_dir).catch_up()


def stream_ledger_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of transactions from a stream of ledger workbooks.

    Each transaction includes the source file and row of its current version, and its delivery count.
    The workbooks may arrive as table rows or as individual files.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "exported")
    files_df = stream_landed_files(
        tables, "ledger_exports", LEDGER_EXPORTS_SCHEMA, export_files
    )
    return ledger.exported_transactions(files_df, output_dir).catch_up()


def stream_lookback_volumes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the count and value of distinct entry versions in each day's lookback window.

    This is the volume each daily export has to redeliver. Returns one row per window end date and type.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "volumes")
    return ledger.lookback_volumes(_stream_deliveries(tables), output_dir).catch_up()


def stream_holdings_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each portfolio's latest holdings snapshot from a stream of poll responses.

    A newer snapshot fully replaces the previous one. Returns one summary row per stored portfolio.
    The responses may arrive as table rows or as individual files.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "snapshots")
    responses_df = stream_landed_files(
        tables, "holdings_responses", RESPONSES_SCHEMA, response_files
    )
    return holdings.portfolio_snapshots(responses_df, output_dir).catch_up()


def stream_position_open_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each position's open flag and subscription date from a stream of instructions."""
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "flags")
    return register.position_open_flags(
        _stream_instructions(tables), output_dir
    ).catch_up()


def stream_unregistered_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on payments into positions that are missing from the register, and therefore from the report.

    Redeliveries are deduplicated; a restated amount, date, type or position raises a new alert.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "alerts")
    return register.unregistered_payments(
        _stream_deliveries(tables), tables.register, output_dir
    ).catch_up()


def stream_instruction_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join a stream of buy instructions with the stream of payments made within the following 30 days.

    A match tells a desk that its instruction has been acted on. Either side may arrive first.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "matches")
    history_df = spark.read.schema(LEDGER_SCHEMA).parquet(
        to_glob_pattern(tables.path("ledger_entries"))
    )
    return register.instruction_payments(
        _stream_instructions(tables),
        _stream_deliveries(tables),
        output_dir,
        history=history_df,
    ).catch_up()
