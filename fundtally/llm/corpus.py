"""Helpers for reading document tables, keying their rows, and filtering or replicating them by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.operators.keyed import first_per_key
from fundtally.session import apply_job_settings

# Composite key that identifies a document even if ids are null or duplicated. Rows with equal keys are one document.
DOC_KEY_COLUMNS = ["doc_id", "digest"]

# Spark's default suits short rows. With documents it would send each Python worker batches several times this size.
_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "8MB"


def apply_text_settings(spark: SparkSession) -> SparkSession:
    """Apply the default session config for text jobs without overriding values the user has set."""
    if spark.conf.get(_ARROW_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT)
    return apply_job_settings(spark)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Apply the text job settings to the session and read `<folder>/<table>.parquet`."""
    return apply_text_settings(spark).read.parquet(f"{folder}/{table}.parquet")


def doc_id() -> Column:
    """Return the document id, cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def clean_text() -> Column:
    """Return the document text as valid UTF-8, with nulls replaced by an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute a document's `DOC_KEY_COLUMNS`."""
    return [
        doc_id(),
        F.xxhash64(F.col("text").cast("string"), F.isnull("text")).alias("digest"),
    ]


def doc_sort_key() -> Column:
    """Return `DOC_KEY_COLUMNS` as a struct that sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), *DOC_KEY_COLUMNS)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). It is deterministic, so task retries give the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _join_key(columns: list) -> Column:
    """Build a string join key. Spark would cast a struct key, forcing the next step on it to reshuffle the texts."""
    return F.struct(*columns).cast("string").alias("key")


def _key_by_document(documents: DataFrame) -> DataFrame:
    """Return each document's join `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return documents.select(_join_key(doc_key_columns()), F.struct("*").alias("row"))


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row, with all its columns, for each document whose key is in `selected_keys`."""
    rows = _key_by_document(documents).join(
        selected_keys.select(_join_key(DOC_KEY_COLUMNS)), "key", "left_semi"
    )
    return first_per_key(
        rows, ["key"], [F.col("row").dropFields("text").cast("string")]
    ).select("row.*")


def replicate_rows(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row, with all its columns, by the number of `copies` that `copy_counts` gives for its key."""
    # Filtering on `copies` here would make Spark compute the column twice, in a second Python worker.
    copies = copy_counts.select(
        _join_key(DOC_KEY_COLUMNS), F.col("copies").cast("int")
    ).distinct()
    rows = _key_by_document(documents).join(copies, "key")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
