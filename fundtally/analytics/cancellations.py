"""Match cancellations to the entries they reverse. The platform books them under new ids with no link to the original."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.entries import (
    CANCELLATION_PREFIX,
    has_type,
    with_cancellations,
)
from fundtally.functions.money import coalesce_zero
from fundtally.operators.keyed import anti_join, semi_join
from fundtally.operators.ordered import OrderedGroups
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

_MATCH_GROUPS = OrderedGroups(
    [*POSITION_KEYS, "base_type", "amount"], ["trade_date", "cancels", "src_order"]
)


def match_cancellations(entries: DataFrame) -> DataFrame:
    """Match each cancellation to the latest preceding unreversed entry with the same position, type and amount.

    Each group is treated as a LIFO stack: originals push and cancellations pop. A running sum gives
    each entry's stack depth, and a cancellation matches the latest original at the same depth. If
    there is none, its `original_id` is null. This avoids a pairwise self-join of the entries.
    """
    is_cancellation = F.col("type").startswith(CANCELLATION_PREFIX)
    base_type = F.when(
        is_cancellation, F.substr("type", F.lit(len(CANCELLATION_PREFIX) + 1))
    ).otherwise(F.col("type"))
    rows = entries.dropna(
        subset=["txn_id", *POSITION_KEYS, "type", "trade_date", "value"]
    ).select(
        "txn_id",
        *POSITION_KEYS,
        "trade_date",
        "src_order",
        is_cancellation.alias("cancels"),
        base_type.alias("base_type"),
        F.abs("value").alias("amount"),
    )
    # Few groups contain a cancellation, so filter to those before sorting.
    return _MATCH_GROUPS.process(
        materialize(semi_join(rows, rows.filter("cancels"), _MATCH_GROUPS.keys)),
        _match_cancellation_pairs,
    )


def without_reversals(entries: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return entries of the given types and their cancellations, excluding matched original/cancellation pairs."""
    rows = materialize(entries.filter(has_type(*with_cancellations(types))))
    matched_pairs = match_cancellations(rows).filter(F.col("original_id").isNotNull())
    return anti_join(
        rows,
        matched_pairs.select(
            F.explode(F.array("cancel_id", "original_id")).alias("txn_id")
        ),
        ["txn_id"],
    )


def _match_cancellation_pairs(rows: DataFrame) -> DataFrame:
    is_original = ~F.col("cancels")
    original_struct = F.when(is_original, F.struct("trade_date", "src_order", "txn_id"))
    with_original = (
        rows.transform(
            _MATCH_GROUPS.running,
            "stacked",
            F.sum,
            F.when(is_original, 1).otherwise(-1),
        )
        .withColumn("height", coalesce_zero("stacked") + is_original.cast("int"))
        .transform(
            _MATCH_GROUPS.running, "original", F.max, original_struct, within=["height"]
        )
    )
    return with_original.filter("cancels").select(
        F.col("txn_id").alias("cancel_id"),
        *_MATCH_GROUPS.keys,
        F.col("original.txn_id").alias("original_id"),
        F.datediff("trade_date", "original.trade_date").alias("days_to_cancel"),
    )
