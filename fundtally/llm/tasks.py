"""Running NumPy code over texts inside tasks, and keeping what lies between the steps of a job."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.files import Files
from fundtally.llm.arrays import CHUNK_BYTES, chunk_by_bytes
from fundtally.session import shared_checkpoint_dir, num_shuffle_partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Shuffles are sized for texts, which take at least this many times the bytes of a few numbers about each.
_TEXT_TO_METADATA_RATIO = 16


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    row_cost: int = 0,
) -> Callable[[Column], Column]:
    """Make a column function of one that gives a value for each text of a chunk. Texts must not be null."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[chunk])
                for chunk in chunk_by_bytes(texts, chunk_bytes, row_cost)
            ]
        )

    over_chunks.__name__ = compute.__name__
    return F.arrow_udf(over_chunks, result_type)


def broadcast_lazy[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Broadcast a recipe of bounded size. Each Python worker builds the value once, for all its tasks."""
    shared = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def value() -> T:
        held = shared.value
        if "value" not in held:
            held["value"] = pickle.loads(held["recipe"])()
        return held["value"]

    return value


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each write as it ends, not whenever garbage is next collected."""
    # Of several threads, only one that found the setting off turns it off again.
    was_off = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    if was_off:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_off:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


class Workspace:
    """Tables of a job in the shared folder: compressed, read by column, and safe from the loss of executors.

    They are removed at the end of the `with` block, so what is to outlast it must be materialized inside.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._files = Files(spark, shared_checkpoint_dir(spark))
        self._folder = self._files.new_folder(
            f"{shared_checkpoint_dir(spark)}/{purpose}-"
        )
        self._tables: dict[DataFrame, str] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        for rows in self._cached:
            rows.unpersist()
        self._files.remove_own(self._folder)

    def cached(self, rows: DataFrame) -> DataFrame:
        """Keep the rows on the executors once they are computed. What is lost there is computed again."""
        self._cached.append(rows.persist())
        return rows

    def release(self, rows: DataFrame) -> None:
        """Give up rows that came from `cached` or `table`, once nothing can need them again."""
        if rows in self._cached:
            self._cached.remove(rows.unpersist())
        if rows in self._tables:
            self._files.remove_own(self._tables.pop(rows))

    def table(self, rows: DataFrame, huge_rows: bool = False) -> DataFrame:
        """Write the rows and read them back, which cuts their lineage."""
        # Parquet would put at least a hundred rows into a group, and a task reads a group at once.
        sizing = {
            "parquet.block.size": 16 << 20,
            "parquet.page.size.row.check.min": 1 if huge_rows else 100,
        }
        path = self._files.new_folder(f"{self._folder}/")
        with freeing_shuffle_files(self._spark):
            rows.write.options(**sizing).parquet(path, compression="zstd")
        stored = self._spark.read.schema(rows.schema).parquet(path)
        self._tables[stored] = path
        return stored

    def narrow_table(self, rows: DataFrame) -> DataFrame:
        """`table` for rows that are far smaller than the corpus, and would otherwise make many tiny files.

        They are shuffled to the few tasks that write them, so that the work which yields them keeps all its own.
        """
        tasks = max(
            self._spark.sparkContext.defaultParallelism,
            num_shuffle_partitions(self._spark) // _TEXT_TO_METADATA_RATIO,
        )
        return self.table(rows.repartition(tasks))
