"""Streaming jobs over the register, alone or joined with the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.files import Files
from fundtally.functions.entries import PAYMENT_TYPES
from fundtally.functions.instructions import has_ids, is_buy
from fundtally.operators.keyed import anti_join
from fundtally.operators.ledger import filter_types
from fundtally.operators.register import open_flags
from fundtally.schemas import INT, LONG, POSITION_KEYS, empty_dataframe, schema_of
from fundtally.session import cached, materialize, num_shuffle_partitions
from fundtally.sinks.editions import VersionedOutput
from fundtally.sinks.tables import BATCH_COLUMN, EDITION_COLUMN, BucketedTable
from fundtally.streaming.jobs import StreamJob, build_append_job, build_upsert_job

PAYMENT_WINDOW_DAYS = 30
# A skewed position's instructions are replicated per salt bucket, so cap the bucket count on large clusters.
MAX_SALT_BUCKETS = 128

_ALERT_COLUMNS = ["txn_id", *POSITION_KEYS, "type", "trade_date", "value"]
_SALT_BUCKETS_SCHEMA = schema_of(owner_id=LONG, entity_id=LONG, lanes=INT)


def position_open_flags(register: DataFrame, root: str) -> StreamJob:
    """Maintain each position's instruction count, open flag and subscription date. State is one row per position."""
    return build_upsert_job(open_flags(register), POSITION_KEYS, root)


def unregistered_payments(
    deliveries: DataFrame, register: DataFrame, root: str
) -> StreamJob:
    """Emit one alert for each distinct inflow to a position that is not in the register.

    Alerts are rare compared with payments, so previously emitted alerts are the job's only state.
    Joining inside `foreachBatch` also lets Spark split a skewed position, which it does not do in a streaming join.
    The register is read once, when the job is built.
    """
    inflows = filter_types(deliveries, [*PAYMENT_TYPES, "Transfer In"])
    inflows = inflows.filter(F.col("txn_id").isNotNull() & has_ids()).select(
        _ALERT_COLUMNS
    )
    alerts = BucketedTable(
        register.sparkSession, f"{root}/table", inflows.schema, ["txn_id"]
    )
    registered = materialize(
        register.filter(has_ids()).select(POSITION_KEYS).distinct()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.join(registered, POSITION_KEYS, "left_anti").distinct()
        ) as unregistered:
            alerts.append(
                anti_join(unregistered, alerts.matching(unregistered), _ALERT_COLUMNS),
                batch_id,
            )

    return StreamJob(
        inflows.writeStream.foreachBatch(process_batch),
        root,
        lambda: alerts.read().drop(BATCH_COLUMN),
    )


def _get_max_salt_buckets(spark: SparkSession, root: str) -> int:
    """Return the salt bucket limit, sized for a position with a third of all payments and persisted on first start."""
    fs = Files(spark, root)
    if not fs.matching(root, "_LANES.*"):
        # A checkpoint without the marker file is from an older version that always used two buckets.
        num_buckets = (
            2
            if fs.exists(f"{root}/checkpoint")
            else num_shuffle_partitions(spark) // 3 + 1
        )
        fs.touch(f"{root}/_LANES.{min(num_buckets, MAX_SALT_BUCKETS)}")
    return int(fs.matching(root, "_LANES.*")[0].rpartition(".")[2])


def _filter_payments(deliveries: DataFrame) -> DataFrame:
    return (
        filter_types(deliveries, PAYMENT_TYPES)
        .select("txn_id", "trade_date", *POSITION_KEYS)
        .dropna()
    )


def _find_skewed_positions(history: DataFrame, max_buckets: int) -> DataFrame:
    """Return the salt bucket count (`lanes`) of each position with more than one partition's share of payments.

    There are always fewer such positions than shuffle partitions.
    """
    payments = _filter_payments(history)
    skew_ratio = (
        F.col("count")
        * num_shuffle_partitions(history.sparkSession)
        / payments.agg(F.count("*")).scalar()
    )
    num_buckets = (
        F.least(F.ceil(skew_ratio), F.lit(max_buckets)).cast("int").alias("lanes")
    )
    return (
        payments.groupBy(*POSITION_KEYS)
        .count()
        .select(*POSITION_KEYS, num_buckets)
        .filter(F.col("lanes") > 1)
    )


def _with_salt_buckets(
    rows: DataFrame, root: str, history: DataFrame | None
) -> DataFrame:
    """Add each position's salt bucket count as `lanes`. Join state depends on it, so it is fixed on first start."""
    spark = rows.sparkSession
    max_buckets = _get_max_salt_buckets(spark, root)
    salt_table = VersionedOutput(spark, f"{root}/lanes", EDITION_COLUMN)
    if not salt_table.published():
        if Files(spark, root).exists(f"{root}/checkpoint"):
            # This checkpoint is from an older version that salted every position across all buckets.
            return rows.withColumn("lanes", F.lit(max_buckets))
        skewed = (
            empty_dataframe(spark, _SALT_BUCKETS_SCHEMA)
            if history is None
            else _find_skewed_positions(history, max_buckets)
        )
        with salt_table.replacing() as folder:
            skewed.hint("rebalance").write.parquet(folder)
    skewed = spark.read.schema(_SALT_BUCKETS_SCHEMA).parquet(
        salt_table.current_folder()
    )
    return (
        rows.join(F.broadcast(skewed), POSITION_KEYS, "left")
        .select(*rows.columns, "lanes")
        .fillna({"lanes": 1})
    )


def instruction_payments(
    register: DataFrame,
    deliveries: DataFrame,
    root: str,
    window_days: int = PAYMENT_WINDOW_DAYS,
    history: DataFrame | None = None,
) -> StreamJob:
    """Match buy instructions to payments into the same position within the following `window_days`.

    The stream-stream join key is the position, a window-length period, and a salt (`lane`). An instruction is
    replicated to every salt bucket of the one or two periods its window overlaps; a payment has one period and
    one salt. This spreads a skewed position across tasks and only compares rows that are close in time.

    Each salt bucket adds a copy of the position's instructions to the state, so only positions that are skewed in
    `history`, a table of deliveries counted on first start, are salted. Salting does not affect which rows match.
    """

    def to_period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (window_days + 1))

    instruction_date = F.col("instruction_date")
    trade_date = F.col("trade_date")
    instructions = (
        register.filter(has_ids() & is_buy() & instruction_date.isNotNull())
        .select(
            F.col("src_order").alias("instruction_order"),
            *POSITION_KEYS,
            instruction_date,
        )
        .transform(_with_salt_buckets, root, history)
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    to_period(instruction_date),
                    to_period(F.date_add(instruction_date, window_days)),
                )
            ),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .drop("lanes")
    )
    payments = (
        _filter_payments(deliveries)
        .dropDuplicates()
        .transform(_with_salt_buckets, root, history)
        .withColumns(
            {"period": to_period(trade_date), "lane": F.pmod(F.hash("txn_id"), "lanes")}
        )
        .drop("lanes")
    )
    matches = (
        instructions.join(payments, [*POSITION_KEYS, "period", "lane"])
        .withColumn("days_after", F.datediff(trade_date, instruction_date))
        .filter(F.col("days_after").between(0, window_days))
    )
    return build_append_job(
        matches.select(
            "instruction_order", "txn_id", "trade_date", *POSITION_KEYS, "days_after"
        ),
        root,
    )
