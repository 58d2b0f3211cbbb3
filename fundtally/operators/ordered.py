"""Running aggregates and row numbers over ordered groups of any size.

A window function processes an entire group in one task. Groups that are too large for that are
range-partitioned instead. The window runs within each partition, and the carry-over from preceding
partitions is computed from one summary row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundtally.operators.keyed import attach, hot_key_condition
from fundtally.session import materialize

_SLICE = "_slice"
_PARTITION_ROW_INDEX = "_place_in_slice"


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, add each row's partition id and row index, and materialize the result."""
    index_columns = {
        _SLICE: F.spark_partition_id(),
        _PARTITION_ROW_INDEX: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(index_columns))


def with_row_numbers(sorted_df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Number the rows returned by `sort_into_partitions` from 1 for each value of the leading sort key.

    The key must have low cardinality, such as a status: one offset per key value and partition is
    broadcast, so the rows are not shuffled.
    """
    partition_stats = sorted_df.groupBy(key, _SLICE).agg(
        F.count("*").alias("_rows"), F.min(_PARTITION_ROW_INDEX).alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window([key], [_SLICE])), F.lit(0)
    )
    offsets = partition_stats.select(
        key, _SLICE, (preceding_count + 1 - F.col("_first")).alias("_offset")
    )
    numbered = attach(sorted_df, F.broadcast(offsets), [key, _SLICE]).withColumn(
        output_column, F.col(_PARTITION_ROW_INDEX) + F.col("_offset")
    )
    return numbered.drop(_SLICE, _PARTITION_ROW_INDEX, "_offset")


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window over rows grouped by `keys` and sorted ascending by `order`, nulls first."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def process(
        self, df: DataFrame, steps: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `steps`, a transformation that uses `running`, range-partitioning any hot groups first."""
        is_hot = hot_key_condition(df, self.keys)
        if is_hot is None:
            return steps(df)
        hot_df = sort_into_partitions(df.filter(is_hot), [*self.keys, *self.order])
        return steps(df.filter(~is_hot)).unionByName(
            steps(hot_df).drop(_SLICE, _PARTITION_ROW_INDEX)
        )

    def running(
        self,
        df: DataFrame,
        output_column: str,
        aggregate: Callable[[str], Column],
        value: Column,
        *,
        within: Sequence[str] = (),
        backwards: bool = False,
    ) -> DataFrame:
        """Add the running sum, min or max of `value` over the preceding rows in each group (null for the first row).

        `within` adds further grouping columns, and `backwards` aggregates over the following rows instead.
        """
        keys = [*self.keys, *within]
        direction = F.desc if backwards else F.asc
        df = df.withColumn(output_column, value)
        agg_expr = aggregate(output_column)
        if _SLICE not in df.columns:
            return df.withColumn(
                output_column,
                agg_expr.over(
                    _preceding_rows_window(
                        keys, [direction(column) for column in self.order]
                    )
                ),
            )

        # Seed each partition's window with its carry-over as an extra first row, identified by a null row index.
        partition_aggs = df.groupBy(*keys, _SLICE).agg(agg_expr.alias(output_column))
        carry_over = partition_aggs.withColumn(
            output_column,
            agg_expr.over(_preceding_rows_window(keys, [direction(_SLICE)])),
        )
        is_data_row = F.col(_PARTITION_ROW_INDEX).isNotNull()
        return (
            df.unionByName(
                carry_over.filter(F.col(output_column).isNotNull()),
                allowMissingColumns=True,
            )
            .withColumn(
                output_column,
                agg_expr.over(
                    _preceding_rows_window(
                        [*keys, _SLICE], [is_data_row, direction(_PARTITION_ROW_INDEX)]
                    )
                ),
            )
            .filter(is_data_row)
        )

    def with_running(
        self,
        df: DataFrame,
        output_column: str,
        aggregate: Callable[[str], Column],
        value: Column,
    ) -> DataFrame:
        """Add a single running aggregate. Shorthand for `process` with one `running` step."""
        return self.process(
            df, lambda subset: self.running(subset, output_column, aggregate, value)
        )
