"""Helpers for reading streams and running streaming jobs.

Corrections can arrive a year late, so no job here uses a watermark: late data is never dropped, and the
result does not depend on arrival order or batch boundaries. A job keeps its checkpoint in the same
folder as its tables, because exactly-once writes to them depend on its batch ids.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fundtally.errors import CorruptTableError
from fundtally.files import Files, to_glob_pattern
from fundtally.operators.keyed import first_per_key
from fundtally.schemas import empty_dataframe
from fundtally.session import apply_job_settings
from fundtally.sinks.editions import VersionedOutput
from fundtally.sinks.tables import BATCH_COLUMN, BatchTable, BucketedTable
from fundtally.sources.book import InputTables

# Maximum input per core in one micro-batch, so that a large backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads the table it maintains."""

    writer: DataStreamWriter
    root: str
    table: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with an optional trigger, such as `processingTime="1 minute"`."""
        fs = Files(SparkSession.active(), self.root)
        if not fs.exists(f"{self.root}/checkpoint") and fs.matching(
            self.root, f"*/{BATCH_COLUMN}=*"
        ):
            raise CorruptTableError(
                f"{self.root} has lost its checkpoint, so new batches would pass for stored ones."
            )
        writer = self.writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()


def _file_stream_reader(spark: SparkSession, **rate_limits: int) -> DataStreamReader:
    rate_limits = rate_limits or {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return apply_job_settings(spark).readStream.options(
        maxFileAge="36500d", **rate_limits
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **rate_limits: int
) -> DataFrame:
    """Read a Parquet table as a stream: existing files first, then new files as they land in its folder.

    `rate_limits` are Spark's micro-batch size options and override BATCH_BYTES_PER_CORE.
    """
    reader = _file_stream_reader(spark, **rate_limits).schema(schema)
    # The streaming file source rejects a single file's path, but accepts a glob that matches it.
    return reader.parquet(
        to_glob_pattern(path) if Files(spark, path).is_file(path) else path
    )


def stream_landed_files(
    inputs: InputTables,
    table: str,
    schema: StructType,
    read_files: Callable[..., DataFrame],
) -> DataFrame:
    """Stream an input table of landed files, or the folder of loose files used in its place.

    Spark records each path in the checkpoint, discovers new paths by listing, and never rereads a processed one.
    A file must therefore be complete when it appears under its name, and a corrected file needs a new name.
    """
    if folder := inputs.loose_folder(table):
        return read_files(inputs.spark, folder, _file_stream_reader(inputs.spark))
    return stream_table(inputs.spark, inputs.path(table), schema)


def stream_table_in_batches(
    spark: SparkSession, path: str, schema: StructType, root: str, steps: int = 3
) -> DataFrame:
    """Like `stream_table`, but read existing data in several batches so an interruption does not lose all progress.

    A batch consists of whole files, so a single-file table is first split, once,
    into files under the job's `root`. Its rows are unchanged.
    """
    if Files(spark, path).is_file(path):
        staging = VersionedOutput(spark, f"{root}/inbox", "copy")
        if not staging.published():
            with staging.replacing() as folder:
                df = spark.read.schema(schema).parquet(path)
                df.write.option("maxRecordsPerFile", -(-df.count() // steps)).parquet(
                    folder
                )
        path = staging.current_folder()
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = min(
        max(round(num_files / steps), 1), spark.sparkContext.defaultParallelism
    )
    return stream_table(spark, path, schema, maxFilesPerTrigger=files_per_batch)


def deduplicate_stream(stream: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Emit the `output_columns` of each distinct row once, however late its duplicates arrive. Requires update mode.

    Unlike `dropDuplicates`, this uses map-side partial aggregation, so a heavily duplicated row
    does not cause skew. Only a hash of the remaining columns is kept in state.
    """
    digest = F.unhex(
        F.md5(
            F.to_json(
                F.struct(
                    *[name for name in stream.columns if name not in output_columns]
                )
            )
        )
    )
    # In a stream, current_timestamp() is the batch timestamp, which is checkpointed and stable across replays.
    timestamped = stream.select(
        *output_columns, digest.alias("digest"), F.current_timestamp().alias("batch")
    )
    flagged = timestamped.groupBy(*output_columns, "digest").agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return flagged.filter("is_new").select(*output_columns)


def batch_table_writer(
    stream: DataFrame,
    table: BatchTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build an update-mode writer that appends each transformed batch of a stateful stream to a table exactly once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.append(transform(batch), batch_id):
            # The rows are already written, but Spark only commits a batch's state when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_job(
    aggregated: DataFrame, keys: Sequence[str], root: str
) -> StreamJob:
    """Build a job that upserts the result of a streaming aggregation into a table.

    Spark's state store holds one row per key and emits the rows updated by each batch. These are appended as a
    partition of a table bucketed by the keys, so the latest row per key can be read without a shuffle.
    """
    table = BucketedTable(
        aggregated.sparkSession, f"{root}/table", aggregated.schema, keys
    )

    def read_latest() -> DataFrame:
        return first_per_key(table.read(), keys, [F.desc(BATCH_COLUMN)]).drop(
            BATCH_COLUMN
        )

    return StreamJob(batch_table_writer(aggregated, table), root, read_latest)


def build_append_job(stream: DataFrame, root: str) -> StreamJob:
    """Build a job that appends a stream to a table through Spark's file sink, which commits each batch exactly once."""
    spark, path = stream.sparkSession, f"{root}/table"

    def read_table() -> DataFrame:
        exists = Files(spark, path).exists(path)
        return (
            spark.read.schema(stream.schema).parquet(path)
            if exists
            else empty_dataframe(spark, stream.schema)
        )

    return StreamJob(
        stream.writeStream.format("parquet").option("path", path), root, read_table
    )
