"""Skew-tolerant joins and top-N selection by key.

Missing ids, blank accounts and pooled positions all produce hot keys. Group-level values are
therefore never computed with a window over the group. They are aggregated, which benefits from
partial aggregation before the shuffle, and joined back using the functions in this module.

These joins are null-safe. Besides matching rows without ids to each other, this makes Spark
shuffle both sides directly into the join, the plan shape that adaptive query execution (AQE) needs
to split a skewed partition. The exception is when `facts` comes directly from another of these
joins on the same keys, so combine lookup tables with regular joins. A side is broadcast only if it
turns out to be small.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtally.session import num_shuffle_partitions

# Groups up to this size are never treated as skewed, regardless of table size.
SMALL_GROUP = 20_000

_BUCKETS_PER_TASK = 4

logger = logging.getLogger(__name__)


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(other.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def attach(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `facts` on null-safe keys. Intended for lookup tables with at most one row per key."""
    return _join(rows, facts, keys, "left")


def inner_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join `facts` on null-safe keys, producing one row per match.

    The keys are compared as a single struct. This forces a new shuffle even directly after an
    `attach` on the same keys, so a hot key on either side can be split.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(facts.withColumn("_key", join_key).drop(*keys), "_key")
        .drop("_key")
    )


def attach_every(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join like `attach`, but for `facts` that may have duplicate keys, producing one row per match.

    Spark only splits skewed partitions on the preserved side of an outer join, so `facts` is checked for
    skew first. If it has a hot key, it is padded with a null row per missing key and inner joined instead.
    """
    if hot_key_condition(facts, keys) is None:
        return attach(rows, facts, keys)
    unmatched_keys = anti_join(rows.select(*keys).distinct(), facts, keys)
    return inner_join(
        rows, facts.unionByName(unmatched_keys, allowMissingColumns=True), keys
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_anti")


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more than one task's share of the rows, or None if there are none.

    Rows are counted per hash bucket rather than per key, so the volume shuffled and collected depends
    on the number of tasks, not on the data. Other keys in a hot key's bucket also match the predicate.
    """
    num_partitions = num_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), num_partitions * _BUCKETS_PER_TASK)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = max(SMALL_GROUP, sum(bucket_sizes.values()) / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return None
    logger.info(
        "Dividing hot values of (%s), which have up to %d rows",
        ", ".join(keys),
        max(bucket_sizes.values()),
    )
    return bucket.isin(hot_buckets)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_column`.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes
    at most `count` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= count
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. `order` must break all ties between distinct rows."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")
