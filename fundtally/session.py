"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundtally.errors import ReconciliationError

# Settings the jobs rely on. All of them can be set on a running session.
JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key are similar and compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # The JVM does not JIT-compile methods above this size, which casting many columns in one stage can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value of a duplicate JSON key. By default, Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state never expires here, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store would preallocate megabytes of disk, and a stream-stream join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Settings for a Spark application dedicated to these jobs.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share much generated code. With one class loader and a large enough cache, it is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fundtally").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _single_machine_settings(num_cores: int) -> dict[str, str]:
    """Return local-mode settings. Spark's cluster-sized defaults would create 200 state stores per stream."""
    return {
        "spark.sql.shuffle.partitions": str(2 * num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.files.openCostInBytes": "512KB",
    }


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the job settings to the session without overriding values that are already set."""
    local_settings = (
        _single_machine_settings(spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else {}
    )
    for key, value in (JOB_SETTINGS | local_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before CPU-heavy work that costs far more than the shuffle.

    Spark sizes partitions by bytes, so compressed files and long documents would otherwise end up in a few tasks.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(num_shuffle_partitions(spark), spark.sparkContext.defaultParallelism), *keys
    )


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under spark.checkpoint.dir, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise ReconciliationError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fundtally-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so the result survives executor loss."""
    shared_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Unlike `materialize`, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_checkpoint_dir(spark)
    return run_concurrently(spark, *[df.checkpoint for df in dfs])
