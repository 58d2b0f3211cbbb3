"""Read raw files from a landing directory into the same schemas as the landed-file tables.

A file's ID is a hash of its relative path, so it is stable when other files are added or removed and
when the directory is moved. Dated files are stored in date partition directories:

    register_workbooks/east desk.xlsx
    ledger_exports/export_date=2025-07-10/feed 1.xlsx
    holdings_responses/snapshot_date=2025-07-10/whole firm.json

A dated file outside a date partition fails a batch job. Streams assign it a null date, as failing would block them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fundtally.files import Files
from fundtally.schemas import (
    DATE,
    LEDGER_EXPORTS_SCHEMA,
    LONG,
    REGISTER_WORKBOOKS_SCHEMA,
    RESPONSES_SCHEMA,
)

# An export ID has the date in its high bits and this many hash bits below, so later dates have higher IDs.
_HASH_BITS = 44
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

MISPLACED = "misplaced"


def _files(
    spark: SparkSession,
    folder: str,
    extension: str,
    date_column: str | None = None,
    stream: DataStreamReader | None = None,
) -> DataFrame:
    reader = (stream.schema(_BINARY_FILE_SCHEMA) if stream else spark.read).format(
        "binaryFile"
    )
    reader = reader.options(pathGlobFilter=f"*.{extension}", recursiveFileLookup=True)
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(
        "path", F.lit(len(Files(spark, folder).qualified(folder)) + 2)
    )
    files_df = reader.load(folder).withColumns(
        {
            "path": relative_path,
            "file_id": F.xxhash64(relative_path),
            "file_name": file_name,
        }
    )
    if date_column is None:
        return files_df
    # Derive the date from file metadata so that date filters prune files without opening them.
    partition_date = F.regexp_extract(
        "_metadata.file_path", rf".*/{date_column}=(\d{{4}}-\d\d-\d\d)/", 1
    ).try_cast(DATE)
    error_message = F.concat(
        "_metadata.file_path",
        F.lit(f" is not in a folder named {date_column}=yyyy-MM-dd"),
    )
    return files_df.withColumn(
        date_column,
        (
            partition_date
            if stream
            else F.coalesce(partition_date, F.raise_error(error_message))
        ),
    )


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all xlsx files under `folder`."""
    return _files(spark, folder, "xlsx").select(REGISTER_WORKBOOKS_SCHEMA.names)


def export_files(
    spark: SparkSession, folder: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Read xlsx files partitioned by `export_date`. Pass a `stream` reader to read them incrementally as they land.

    An export's ID also hashes its content, so a corrected or extended file is treated as new, while an identical
    copy at the same path is not. `landing` is a sort key of export date, modification time and path.

    `stamp` is a fingerprint of a file's path, size and modification time. It comes from the directory
    listing, so selecting or filtering on it does not open any files.
    """
    epoch_day = F.coalesce(F.unix_date("export_date"), F.lit(0)).cast(LONG)
    file_id = F.shiftleft(epoch_day, _HASH_BITS) + F.shiftrightunsigned(
        F.xxhash64("path", "content"), 64 - _HASH_BITS
    )
    sort_key = F.format_string(
        "%06d %015d %s", epoch_day, F.unix_millis("modificationTime"), "path"
    )
    fingerprint = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    files_df = _files(spark, folder, "xlsx", "export_date", stream).withColumn(
        "file_id", file_id
    )
    return files_df.select(
        *LEDGER_EXPORTS_SCHEMA.names,
        sort_key.alias("landing"),
        fingerprint.alias("stamp"),
    )


def response_files(
    spark: SparkSession, folder: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Read saved JSON response bodies partitioned by `snapshot_date`. The file name identifies the portfolio."""
    response_cols = {
        "response_id": F.col("file_id"),
        "job_id": F.col("file_id"),
        "portfolio_id": F.xxhash64("file_name"),
        "attempt": F.lit(1),
        "polled_at": F.col("modificationTime"),
        "http_status": F.lit(200),
        "body": F.col("content").cast("string"),
    }
    return (
        _files(spark, folder, "json", "snapshot_date", stream)
        .withColumns(response_cols)
        .select(RESPONSES_SCHEMA.names)
    )
