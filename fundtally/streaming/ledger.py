"""Streaming jobs over ledger rows and ledger workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.functions.entries import latest_version
from fundtally.functions.money import total
from fundtally.operators.ledger import LOOKBACK_DAYS
from fundtally.plans.activity_store import ActivityStore
from fundtally.plans.intake import add_to_quarantine, unusable_files
from fundtally.schemas import (
    DATE,
    ENTRY_COLUMNS,
    ENTRY_TYPES,
    INT,
    LONG,
    TEXT,
    TOTAL,
    VERSION_COLUMNS,
    schema_of,
)
from fundtally.session import cached
from fundtally.sinks.tables import BatchTable, BucketedTable
from fundtally.sources.landed_files import MISPLACED
from fundtally.sources.ledger_exports import EXPORT_ARRIVAL, audit_exports, export_rows
from fundtally.sources.workbooks import scan_workbooks
from fundtally.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    batch_table_writer,
    build_upsert_job,
)

_ARRIVAL_ORDER = ["landing", *EXPORT_ARRIVAL]
_EXPORTED_SCHEMA = schema_of(
    **ENTRY_TYPES, landing=TEXT, file_id=LONG, row_no=INT, deliveries=LONG
)
_VOLUMES_SCHEMA = schema_of(
    trade_date=DATE, type=TEXT, versions=LONG, gross_value=TOTAL
)


def latest_transactions(deliveries: DataFrame, root: str) -> StreamJob:
    """Maintain the latest version of every transaction.

    State holds one version per id. Map-side partial aggregation means that a hot id, or the
    null id, shuffles only one row per input task.
    """
    latest = deliveries.groupBy("txn_id").agg(
        latest_version([*VERSION_COLUMNS, "src_order"]).alias("current")
    )
    return build_upsert_job(latest.select("txn_id", "current.*"), ["txn_id"], root)


def read_transactions_from_state(spark: SparkSession, root: str) -> DataFrame:
    """Read the `latest_transactions` table from the state store, as of the last completed batch.

    This reads one row per transaction regardless of the number of batches, which suits a long-running job.
    """
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    version_field, _rank_field = state.schema["value"].dataType.names
    return state.select("key.txn_id", f"value.{version_field}.*")


def position_activity(deliveries: DataFrame, root: str) -> StreamJob:
    """Maintain the position summary. A correction fully retracts the version it replaces."""
    store = ActivityStore(deliveries.sparkSession, root)
    return StreamJob(
        deliveries.writeStream.foreachBatch(store.apply), root, store.summary
    )


def _dedupe_exported(rows: DataFrame) -> DataFrame:
    latest = latest_version([*VERSION_COLUMNS, *_ARRIVAL_ORDER], _ARRIVAL_ORDER).alias(
        "current"
    )
    transactions = rows.groupBy("txn_id").agg(
        latest, F.sum("deliveries").alias("deliveries")
    )
    return transactions.select("txn_id", "current.*", "deliveries")


def exported_transactions(files: DataFrame, root: str) -> StreamJob:
    """Upsert the rows of ledger workbooks as they land, and quarantine invalid files.

    Both outputs come from parsing each file once, so this uses `foreachBatch` instead of a streaming aggregation.
    Ties between loose files are broken by `landing`, as in the daily run. A file without an export date is invalid.
    """
    if "landing" not in files.columns:
        files = files.withColumn("landing", F.lit(None).cast(TEXT))
    table = BucketedTable(
        files.sparkSession, f"{root}/table", _EXPORTED_SCHEMA, ["txn_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(scan_workbooks(batch)) as blocks:
            has_date = F.col("export_date").isNotNull()
            rows = export_rows(blocks.filter(has_date)).withColumn(
                "deliveries", F.lit(1)
            )
            audit = audit_exports(blocks).withColumn(
                "outcome", F.when(has_date, F.col("outcome")).otherwise(MISPLACED)
            )
            table.append(_dedupe_exported(rows), batch_id)
            add_to_quarantine(unusable_files(batch, audit), root, batch_id)

    def read_latest() -> DataFrame:
        return _dedupe_exported(table.read()).drop("landing")

    return StreamJob(files.writeStream.foreachBatch(process_batch), root, read_latest)


def _sum_volumes(rows: DataFrame, day_column: str = "trade_date") -> DataFrame:
    aggregates = [
        F.sum("versions").alias("versions"),
        total("gross_value").alias("gross_value"),
    ]
    return rows.groupBy(day_column, "type").agg(*aggregates)


def lookback_volumes(
    deliveries: DataFrame, root: str, lookback_days: int = LOOKBACK_DAYS
) -> StreamJob:
    """Count and sum distinct transaction versions by type over the sliding lookback window ending on each day.

    The stream pre-aggregates by trade date, so only daily totals are exploded into the windows that contain them.
    """
    dated = deliveries.filter(F.col("trade_date").isNotNull()).select(ENTRY_COLUMNS)
    versions = deduplicate_stream(dated, ["trade_date", "type", "value"])
    volumes = versions.select(
        "trade_date",
        "type",
        F.lit(1).alias("versions"),
        F.abs("value").alias("gross_value"),
    )
    daily_table = BatchTable(deliveries.sparkSession, f"{root}/table", _VOLUMES_SCHEMA)

    def read_window_totals() -> DataFrame:
        window_ends = F.sequence("trade_date", F.date_add("trade_date", lookback_days))
        return _sum_volumes(
            daily_table.read().withColumn("window_end", F.explode(window_ends)),
            "window_end",
        )

    return StreamJob(
        batch_table_writer(volumes, daily_table, _sum_volumes), root, read_window_totals
    )
