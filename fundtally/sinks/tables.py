"""Parquet tables maintained by the jobs: either fully replaced, or append-only with one partition per batch.

Every write goes to a new directory that becomes visible only on commit, so an interrupted run changes nothing.
"""

import hashlib
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtally.errors import CorruptTableError
from fundtally.files import Files
from fundtally.schemas import LONG, empty_dataframe, schema_of
from fundtally.session import num_shuffle_partitions
from fundtally.sinks.editions import VersionedOutput

BATCH_COLUMN = "batch"
EDITION_COLUMN = "edition"


def replace_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at `root` with `df` and read it back. `df` may be derived from the table's current contents.

    The previous version is retained for in-flight readers until the next replacement.
    """
    with VersionedOutput(df.sparkSession, root, EDITION_COLUMN).replacing(
        spared=1
    ) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return read_current_table(df.sparkSession, root, df.schema)


def read_current_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the latest version written to `root` by `replace_table`. A missing table is read as empty."""
    output = VersionedOutput(spark, root, EDITION_COLUMN)
    return output.read(list(output.published().values())[-1:], schema)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the fully replaced or append-only table at `root`, inferring its schema."""
    is_batch_table = bool(Files(spark, root).matching(root, f"{BATCH_COLUMN}=*"))
    output = VersionedOutput(
        spark, root, BATCH_COLUMN if is_batch_table else EDITION_COLUMN
    )
    versions = list(output.published().values())
    return output.read_as_stored(versions if is_batch_table else versions[-1:]).drop(
        EDITION_COLUMN
    )


class BatchTable:
    """An append-only table partitioned by `batch`.

    Writes with an explicit batch ID are idempotent. Streaming jobs pass their micro-batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._columns = schema.names
        self._schema = schema_of(
            **{field.name: field.dataType for field in schema}, **{BATCH_COLUMN: LONG}
        )
        self._partition_by = partition_by
        self._batches = VersionedOutput(spark, root, BATCH_COLUMN)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.next_batch() > 0

    def next_batch(self) -> int:
        """Return the lowest ID that a new batch can have."""
        return max(map(int, self._batches.published()), default=-1) + 1

    def verify(self) -> None:
        """Raise CorruptTableError if a batch is modified or missing. Only for tables with auto-assigned batch IDs."""
        for expected_id, version in enumerate(self._batches.published().values()):
            if int(version.label) != expected_id:
                raise CorruptTableError(
                    f"Batch {expected_id} of {self._batches.root} is gone."
                )
            self._batches.verified(version)

    def read(self) -> DataFrame:
        """Read all committed rows, including the `batch` column. A missing table is read as empty."""
        return self._batches.read(
            list(self._batches.published().values()), self._schema
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append `df` as a batch unless `batch_id` or a later one is committed. Return whether it was written."""
        next_batch_id = self.next_batch()
        if batch_id is not None and batch_id < next_batch_id:
            return False
        with self._batches.publishing(
            f"{next_batch_id if batch_id is None else batch_id:010d}"
        ) as folder:
            self._write(df.select(self._columns), folder)
        return True

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self._partition_by).parquet(folder)


class BucketedTable(BatchTable):
    """A BatchTable bucketed by key columns, so that windows, aggregations and joins on them avoid a shuffle.

    It is registered as an external table in the session catalog on first read, so it needs no metastore and
    dropping it loses no data. The bucket count is the shuffle partition count of the session that wrote the
    first batch. Each bucket is processed by a single task, so a batch should have few rows per key.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, root, schema)
        self._keys = list(keys)
        self._files = Files(spark, root)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, which is persisted on first access and fixed from then on."""
        default_buckets = min(
            num_shuffle_partitions(self._spark),
            int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        return int(
            self._files.claim(f"{self._batches.root}/_BUCKETS", str(default_buckets))
        )

    def read(self) -> DataFrame:
        """Read all committed rows, including the `batch` column. A missing table is read as empty."""
        batch_dirs = {
            int(label): self._batches.verified(version)
            for label, version in self._batches.published().items()
        }
        if not batch_dirs:
            return empty_dataframe(self._spark, self._schema)
        # Partitions are resolved lazily, so exclude any batches added to the catalog before the query runs.
        return self._spark.table(self._declare(batch_dirs)).filter(
            F.col(BATCH_COLUMN) <= max(batch_dirs)
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose keys occur in the smaller `lookup_df`, plus any with a null key.

        Only `lookup_df` is shuffled. A null-safe join would not be on the raw key columns and could not use bucketing.
        """
        keys_df = (
            lookup_df.select(self._keys)
            .distinct()
            .repartition(self.buckets, *self._keys)
        )
        joined_df = self.read().join(
            keys_df.withColumn("_wanted", F.lit(True)).hint("shuffle_hash"),
            self._keys,
            "left",
        )
        return joined_df.filter(F.greatest("_wanted", *map(F.isnull, self._keys))).drop(
            "_wanted"
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write through a staging table, which hides the batch until commit. Spark only writes buckets to tables."""
        staging_table = f"fundtally_staging_{uuid.uuid4().hex}"
        writer = df.repartition(self.buckets, *self._keys).write.bucketBy(
            self.buckets, *self._keys
        )
        writer.sortBy(*self._keys).saveAsTable(
            staging_table, "parquet", path=self._files.qualified(folder)
        )
        self._spark.sql(f"DROP TABLE {staging_table}")

    def _declare(self, batch_dirs: dict[int, str]) -> str:
        """Register the table and its committed batches in the catalog, and return the table name."""

        def location_clause(folder: str) -> str:
            escaped_path = (
                self._files.qualified(folder).replace("\\", "\\\\").replace("'", "\\'")
            )
            return f"LOCATION '{escaped_path}'"

        # The first batch's directory is unique, so a table recreated at the same path gets a different name.
        table_name = f"fundtally_{hashlib.sha256(location_clause(batch_dirs[min(batch_dirs)]).encode()).hexdigest()[:32]}"
        bucket_cols = ", ".join(self._keys)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._schema.toDDL()}) "
            f"USING parquet OPTIONS (ignoreCorruptFiles false) PARTITIONED BY ({BATCH_COLUMN}) "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS {location_clause(self._batches.root)}"
        )
        existing_partitions = {
            row.partition
            for row in self._spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        if new_batch_ids := [
            batch_id
            for batch_id in batch_dirs
            if f"{BATCH_COLUMN}={batch_id}" not in existing_partitions
        ]:
            partition_specs = [
                f"PARTITION ({BATCH_COLUMN} = {batch_id}) {location_clause(batch_dirs[batch_id])}"
                for batch_id in new_batch_ids
            ]
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return table_name
