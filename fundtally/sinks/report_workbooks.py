"""Excel export of the report: one workbook per advisor, with an Open and a Closed sheet.

Rows are partitioned by workbook and sorted, then streamed into the file by a task.
A sheet holds about a million rows. Larger advisors are split into volumes that separate tasks
can write, so the work per file is bounded by two full sheets regardless of skew.
"""

import logging
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.files import Files
from fundtally.functions.labels import CLOSED, OPEN
from fundtally.functions.money import total
from fundtally.functions.text import normalize_group_name
from fundtally.operators.ordered import OrderedGroups
from fundtally.operators.report import (
    REPORT_HEADINGS,
    REPORT_TYPES,
    report_order,
    sheet_headings,
)
from fundtally.schemas import TEXT, TOTAL
from fundtally.session import materialize, repartition_across_cores
from fundtally.sinks import xlsx
from fundtally.sinks.editions import VersionedOutput
from fundtally.sources.landed_files import workbook_files
from fundtally.sources.workbooks import scan_workbooks, sheet_rows

# Excel's row limit per sheet, excluding the header row.
MAX_SHEET_ROWS = 1_048_575

# Cell fill colour for each open reason: light green, red and orange.
REASON_COLOURS = {
    "In Buy Process": "E6FFE6",
    "Not Received": "FFE6E6",
    "Unfunded Capital": "FFE6CC",
}

_WORKBOOK_KEYS = ["recipient", "volume"]
_MANIFEST_SCHEMA = "recipient string, volume bigint, file_name string"

# Pickle the xlsx writer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

logger = logging.getLogger(__name__)


def _with_volume(df: DataFrame, sheet_capacity: int) -> DataFrame:
    """Add each row's `volume` number within its recipient. Rows are only numbered if a sheet would overflow."""
    sheet_groups = OrderedGroups(["recipient", "status"], report_order())
    materialized_df = materialize(df)
    overflow_count = (
        materialized_df.groupBy(*sheet_groups.keys)
        .count()
        .filter(F.col("count") > sheet_capacity)
        .count()
    )
    if not overflow_count:
        return materialized_df.withColumn("volume", F.lit(1))
    logger.warning(
        "%d lists exceed %d rows and go on in further volumes",
        overflow_count,
        sheet_capacity,
    )
    numbered_df = sheet_groups.with_running(
        materialized_df, "lines_before", F.sum, F.lit(1)
    ).fillna({"lines_before": 0})
    return numbered_df.withColumn(
        "volume", F.floor(F.col("lines_before") / sheet_capacity) + 1
    )


def _file_name() -> Column:
    """Build a portable file name, with a hash to avoid collisions between similar advisor names."""
    slug = F.substring(F.regexp_replace("recipient", "[^a-z0-9]+", "-"), 1, 40)
    volume = F.when(F.col("volume") > 1, F.col("volume"))
    digest = F.substring(F.sha2("recipient", 256), 1, 20)
    return F.concat(
        F.concat_ws("-", F.lit("report"), slug, digest, volume), F.lit(".xlsx")
    )


def _partition_by_workbook(df: DataFrame) -> DataFrame:
    """Repartition by workbook, sort by sheet and report order, and cast the report columns to strings."""
    sorted_df = repartition_across_cores(df, *_WORKBOOK_KEYS).sortWithinPartitions(
        *_WORKBOOK_KEYS, "status", *report_order()
    )
    string_cols = [F.col(name).cast("string") for name in REPORT_HEADINGS]
    return sorted_df.select(
        *_WORKBOOK_KEYS, _file_name().alias("file_name"), "status", *string_cols
    )


def _write_volumes(sorted_df: DataFrame, folder: str, staging_dir: str) -> DataFrame:
    """Return a manifest DataFrame that writes every workbook to `folder` when evaluated.

    Each workbook is staged and moved into place once complete, so a failed task leaves only a staging file,
    which is deleted along with that output version.
    """

    def make_getter(*names: str) -> itemgetter:
        return itemgetter(*map(sorted_df.columns.index, names))

    workbook_key = make_getter(*_WORKBOOK_KEYS, "file_name")
    sheet_key = make_getter("status")
    headers = {
        status: list(sheet_headings(status).values()) for status in (OPEN, CLOSED)
    }
    cell_getters = {status: make_getter(*sheet_headings(status)) for status in headers}
    amount_headers = {
        header for name, header in REPORT_HEADINGS.items() if REPORT_TYPES[name] != TEXT
    }
    highlights = {
        (REPORT_HEADINGS["open_reason"], reason): colour
        for reason, colour in REASON_COLOURS.items()
    }
    uris = [
        Files(sorted_df.sparkSession, path).uri(path) for path in (folder, staging_dir)
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, output_path), (_, staging_path) = map(FileSystem.from_uri, uris)
        fs.create_dir(output_path)
        fs.create_dir(staging_path)
        all_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (recipient, volume, file_name), rows in groupby(all_rows, workbook_key):
            sheets = (
                (status, map(cell_getters[status], status_rows))
                for status, status_rows in groupby(rows, sheet_key)
            )
            staging_file = f"{staging_path}/{uuid.uuid4().hex}"
            with fs.open_output_stream(
                staging_file, buffer_size=1 << 16
            ) as output_stream:
                xlsx.write_workbook(
                    output_stream, headers, sheets, amount_headers, highlights
                )
            fs.move(staging_file, f"{output_path}/{file_name}")
            yield pa.record_batch(
                {"recipient": [recipient], "volume": [volume], "file_name": [file_name]}
            )

    return sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)


def write_workbooks(
    report_df: DataFrame,
    root: str,
    recipient: Column,
    sheet_capacity: int = MAX_SHEET_ROWS,
) -> str:
    """Atomically replace the workbooks under `root`, one per recipient, and return the new version's directory."""
    sorted_df = _partition_by_workbook(
        _with_volume(report_df.withColumn("recipient", recipient), sheet_capacity)
    )
    with VersionedOutput(
        report_df.sparkSession, root, "delivery"
    ).replacing() as folder:
        _write_volumes(
            sorted_df, f"{folder}/workbooks", f"{folder}/_drafts"
        ).write.parquet(f"{folder}/manifest")
    return folder


def write_advisor_workbooks(report_df: DataFrame, root: str) -> str:
    """Write one workbook per advisor, ignoring case and surrounding whitespace in advisor names."""
    return write_workbooks(report_df, root, normalize_group_name("advisor"))


def list_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Return the `recipient`, 1-based `volume` and `path` of each workbook in the current version, sorted."""
    folder = VersionedOutput(spark, root, "delivery").current_folder()
    path = F.concat(F.lit(f"{folder}/workbooks/"), "file_name").alias("path")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select(*_WORKBOOK_KEYS, path)
        .orderBy(*_WORKBOOK_KEYS)
    )


def describe_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize written workbooks per advisor: first file name, row count per sheet and open unfunded capital."""
    blocks_df = scan_workbooks(workbook_files(spark, folder))
    rows_df = sheet_rows(blocks_df, {"unfunded": REPORT_HEADINGS["unfunded_capital"]})
    is_open = F.col("sheet") == OPEN
    file_stats_df = rows_df.groupBy("file_name").agg(
        F.count_if(is_open).alias("open_rows"),
        F.count_if(~is_open).alias("closed_rows"),
        total(F.when(is_open, F.col("unfunded").cast(TOTAL))).alias("open_unfunded"),
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    by_advisor = manifest_df.join(file_stats_df, "file_name", "left").groupBy(
        F.col("recipient").alias("advisor")
    )
    return by_advisor.agg(
        F.min_by("file_name", "volume").alias("file_name"),
        F.sum("open_rows").alias("open_rows"),
        F.sum("closed_rows").alias("closed_rows"),
        total("open_unfunded").alias("open_unfunded"),
    )
