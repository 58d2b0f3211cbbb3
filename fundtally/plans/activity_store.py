"""Persisted position summaries: an incrementally maintained summary and point-in-time snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.errors import CorruptTableError
from fundtally.functions.entries import latest_version
from fundtally.functions.money import total
from fundtally.operators.activity import (
    ACTIVITY_TYPES,
    activity_as_known_on,
    activity_changes,
    counted_entries,
    summarize_activity,
)
from fundtally.operators.keyed import first_per_key
from fundtally.operators.ledger import dedupe_latest
from fundtally.schemas import (
    DATE,
    ENTRY_TYPES,
    LONG,
    POSITION_KEYS,
    TEXT,
    TOTAL,
    VERSION_COLUMNS,
    schema_of,
)
from fundtally.sinks.editions import VersionedOutput
from fundtally.sinks.tables import BATCH_COLUMN, BucketedTable

_VERSIONS_SCHEMA = schema_of(**ENTRY_TYPES, src_order=LONG)
_SUBTOTALS_SCHEMA = schema_of(
    owner_id=LONG, entity_id=LONG, type=TEXT, trade_date=DATE, entries=LONG, value=TOTAL
)
_CHANGES_SCHEMA = schema_of(
    owner_id=LONG, entity_id=LONG, change=TEXT, **ACTIVITY_TYPES
)
_SNAPSHOTS_SCHEMA = schema_of(
    known_on=DATE, owner_id=LONG, entity_id=LONG, **ACTIVITY_TYPES
)


class ActivityStore:
    """An incremental position summary in which each batch recomputes only the positions it affects.

    State is held in three bucketed tables partitioned by batch: transaction versions, position subtotals by type and
    trade date, and the summary's change log. Subtotals are kept per date so that a last trade date can revert when
    its only entry is retracted. Each batch uses bucketed joins, so stored data is never shuffled, and appends only
    its changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = BucketedTable(
            spark, f"{root}/versions", _VERSIONS_SCHEMA, ["txn_id"]
        )
        self._subtotals = BucketedTable(
            spark, f"{root}/subtotals", _SUBTOTALS_SCHEMA, POSITION_KEYS
        )
        self._changes = BucketedTable(
            spark, f"{root}/summary", _CHANGES_SCHEMA, POSITION_KEYS
        )
        if self._changes.exists() and not self._versions.exists():
            raise CorruptTableError(
                f"{root} has a summary without the versions behind it. Start a new folder."
            )

    def summary(self) -> DataFrame:
        """Return the activity of every position after the batches applied so far."""
        return _latest_active_rows(self._changes.read())

    def changes(self, batch_no: int) -> DataFrame:
        """Return the positions that a batch inserted, updated or deleted."""
        return _read_batch(self._changes, batch_no)

    def apply(self, deliveries: DataFrame, batch_no: int) -> None:
        """Apply a batch. Batch numbers must increase; retrying an interrupted or completed batch is safe.

        A batch is committed once its versions are written. If the run then fails, the next call completes it.
        """
        if (next_batch_no := self._versions.next_batch()) > self._changes.next_batch():
            self._complete(next_batch_no - 1)
        if self._versions.append(dedupe_latest(deliveries), batch_no):
            self._complete(batch_no)

    def _complete(self, batch_no: int) -> None:
        deltas = counted_entries(self._movements(batch_no)).withColumn(
            "value", F.col("entries") * F.col("value")
        )
        self._subtotals.append(_merge_subtotals(deltas), batch_no)
        self._changes.append(self._effects(batch_no), batch_no)

    def _movements(self, batch_no: int) -> DataFrame:
        """Return a batch's deltas: `entries` is +1 for each new current version and -1 for the one it supersedes."""
        incoming = _read_batch(self._versions, batch_no)
        if not self._changes.exists():
            return incoming.withColumn("entries", F.lit(1))
        version_pairs = (
            self._versions.matching(incoming)
            .groupBy("txn_id")
            .agg(
                latest_version(
                    VERSION_COLUMNS, among=F.col(BATCH_COLUMN) < batch_no
                ).alias("old"),
                latest_version(VERSION_COLUMNS).alias("new"),
            )
        )
        old, new = F.col("old"), F.col("new")
        deltas = F.array(
            old.withField("entries", F.lit(-1)), new.withField("entries", F.lit(1))
        )
        return version_pairs.filter(~old.eqNullSafe(new)).select(
            F.inline(F.array_compact(deltas))
        )

    def _effects(self, batch_no: int) -> DataFrame:
        """Recompute the positions whose subtotals a batch changed, and diff them against the stored summary."""
        affected = _read_batch(self._subtotals, batch_no)
        if not self._changes.exists():
            return summarize_activity(affected).withColumn("change", F.lit("inserted"))
        recomputed = summarize_activity(
            _merge_subtotals(self._subtotals.matching(affected))
        )
        return activity_changes(
            _latest_active_rows(self._changes.matching(affected)), recomputed
        )


def _read_batch(table: BucketedTable, batch_no: int) -> DataFrame:
    return table.read().filter(F.col(BATCH_COLUMN) == batch_no).drop(BATCH_COLUMN)


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    grouped = subtotals.groupBy(*POSITION_KEYS, "type", "trade_date")
    sums = grouped.agg(F.sum("entries").alias("entries"), total("value").alias("value"))
    return sums.filter("entries != 0 OR value != 0")


def _latest_active_rows(changes: DataFrame) -> DataFrame:
    latest = first_per_key(changes, POSITION_KEYS, [F.desc(BATCH_COLUMN)])
    return latest.filter(F.col("change") != "deleted").drop("change", BATCH_COLUMN)


def backfill_activity(
    deliveries: DataFrame, as_of_dates: Sequence[date], root: str
) -> DataFrame:
    """Write and return a point-in-time summary for each date, reusing snapshots that are already published."""
    snapshots = VersionedOutput(deliveries.sparkSession, root, "known_on")
    published = snapshots.published()
    missing_dates = sorted({day for day in as_of_dates if str(day) not in published})
    if missing_dates:
        snapshots.publish_partitions(
            activity_as_known_on(deliveries, missing_dates),
            [str(day) for day in missing_dates],
        )
        published = snapshots.published()
    return snapshots.read(
        [published[str(day)] for day in sorted(set(as_of_dates))], _SNAPSHOTS_SCHEMA
    )
