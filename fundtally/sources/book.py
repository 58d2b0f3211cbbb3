"""The firm's input tables: a directory with one Parquet table, `<name>.parquet`, per input.

A table of landed files can instead be supplied as a directory `<name>` containing the raw files.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtally import schemas
from fundtally.files import Files
from fundtally.operators.ledger import dedupe_latest
from fundtally.operators.register import conform_register
from fundtally.session import apply_job_settings
from fundtally.sources.landed_files import export_files, response_files, workbook_files
from fundtally.sources.workbooks import (
    convert_1904_dates,
    rename_headers,
    scan_workbooks,
)


@dataclass(frozen=True)
class DeskHabits:
    """Parsing options for register workbooks that differ from the standard layout.

    `header_aliases` maps desk-specific headers to the standard ones. With `dates_1904`, workbooks that
    declare the 1904 date system use that epoch; otherwise all date serials count from 1899-12-30.
    """

    header_aliases: Mapping[str, str] = field(default_factory=dict)
    dates_1904: bool = False


class InputTables:
    """The input tables in one directory. Each table's schema is validated on first access.

    Creating an instance also applies any JOB_SETTINGS that are not already set on the session.
    """

    def __init__(
        self, spark: SparkSession, folder: str, habits: DeskHabits | None = None
    ):
        self.spark = apply_job_settings(spark)
        self.folder = str(folder).rstrip("/")
        self.habits = habits or DeskHabits()

    def path(self, table_name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{table_name}.parquet"

    def loose_folder(self, table_name: str) -> str | None:
        """Return a table's raw file directory, or None if it is missing or the Parquet table exists."""
        folder = f"{self.folder}/{table_name}"
        return (
            folder
            if self._exists(folder) and not self._exists(self.path(table_name))
            else None
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The full ledger history, including duplicates and superseded versions."""
        return self._table("ledger_entries", schemas.LEDGER_SCHEMA)

    @property
    def opening_history(self) -> DataFrame | None:
        """The stored ledger history, or None if the directory has no `ledger_entries` table."""
        return self.deliveries if self._exists(self.path("ledger_entries")) else None

    @cached_property
    def entries(self) -> DataFrame:
        """The latest version of each transaction."""
        return dedupe_latest(self.deliveries)

    def entries_known_on(self, as_of_date: date | None) -> DataFrame:
        """Return the latest version of each transaction exported on or before `as_of_date`. None means no cutoff."""
        return (
            self.entries
            if as_of_date is None
            else dedupe_latest(
                self.deliveries.filter(F.col("export_date") <= as_of_date)
            )
        )

    @cached_property
    def register(self) -> DataFrame:
        """The stored register of investment instructions."""
        return conform_register(self._scan("register_rows"))

    @cached_property
    def snapshots(self) -> DataFrame:
        """All stored daily snapshots of the platform's holdings."""
        return self._table("holding_snapshots", schemas.HOLDINGS_SCHEMA)

    def holdings(self, snapshot_date: date) -> DataFrame:
        """Return the holdings snapshot for the given date."""
        return self.snapshots.filter(F.col("snapshot_date") == snapshot_date)

    @cached_property
    def adjustments(self) -> DataFrame:
        """Capital called and returned before positions were transferred to the platform."""
        return self._table("transfer_adjustments", schemas.ADJUSTMENTS_SCHEMA)

    @cached_property
    def ledger_exports(self) -> DataFrame:
        """The landed ledger workbooks, one per row."""
        return self._landed(
            "ledger_exports", schemas.LEDGER_EXPORTS_SCHEMA, export_files
        )

    @cached_property
    def register_workbooks(self) -> DataFrame:
        """The register workbooks maintained by the desks, one per row."""
        return self._landed(
            "register_workbooks", schemas.REGISTER_WORKBOOKS_SCHEMA, workbook_files
        )

    @cached_property
    def register_blocks(self) -> DataFrame:
        """The register workbooks, parsed into blocks and normalized to the standard layout per `DeskHabits`."""
        blocks_df = rename_headers(
            scan_workbooks(self.register_workbooks), self.habits.header_aliases
        )
        return convert_1904_dates(blocks_df) if self.habits.dates_1904 else blocks_df

    @cached_property
    def responses(self) -> DataFrame:
        """The API responses from polling the platform's holdings jobs."""
        return self._landed(
            "holdings_responses", schemas.RESPONSES_SCHEMA, response_files
        )

    def _exists(self, path: str) -> bool:
        return Files(self.spark, self.folder).exists(path)

    def _scan(self, table_name: str) -> DataFrame:
        return self.spark.read.option("ignoreCorruptFiles", False).parquet(
            self.path(table_name)
        )

    def _table(self, table_name: str, schema: StructType) -> DataFrame:
        return schemas.conform_schema(self._scan(table_name), schema, table_name)

    def _landed(
        self, table_name: str, schema: StructType, read_files: Callable[..., DataFrame]
    ) -> DataFrame:
        if folder := self.loose_folder(table_name):
            return read_files(self.spark, folder)
        return self._table(table_name, schema)
