"""Streaming ingestion of responses to holdings requests.

A full snapshot arrives every day, so most stored data is superseded. The job therefore maintains two tables:
the holdings, and a narrow index with one row per result, bucketed by portfolio. Batches use the index to find which
incoming results are newer than the current ones, and readers use it to prune superseded holdings partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.errors import CorruptTableError
from fundtally.files import Files
from fundtally.functions.money import total
from fundtally.operators.funding import HOLDING_AMOUNT_COLUMNS
from fundtally.operators.keyed import first_per_key
from fundtally.plans.intake import add_to_quarantine
from fundtally.schemas import DATE, LONG, schema_of
from fundtally.session import cached
from fundtally.sinks.tables import BATCH_COLUMN, BatchTable, BucketedTable
from fundtally.sources.holdings_responses import (
    HOLDING_ROWS,
    malformed,
    newest_results,
    parse_responses,
    prepare_holdings,
    results,
)
from fundtally.sources.landed_files import MISPLACED
from fundtally.streaming.jobs import StreamJob

_RESULTS_SCHEMA = schema_of(portfolio_id=LONG, response_id=LONG, snapshot_date=DATE)
_RESULT_KEYS = [BATCH_COLUMN, "response_id"]


class SnapshotStore:
    """Stores each portfolio's latest holdings by snapshot date, breaking ties by the highest response id."""

    def __init__(self, spark: SparkSession, root: str):
        if Files(spark, root).exists(f"{root}/table"):
            raise CorruptTableError(
                f"{root} keeps its snapshots in another layout. Start a new folder."
            )
        self._holdings = BatchTable(spark, f"{root}/holdings", HOLDING_ROWS)
        self._results = BucketedTable(
            spark, f"{root}/results", _RESULTS_SCHEMA, ["portfolio_id"]
        )

    def apply(self, incoming: DataFrame, batch_id: int) -> None:
        """Store the incoming results that supersede the current ones. `incoming` should be cheap to read twice.

        Holdings are written first and become visible once their results are written. Replaying a batch is safe.
        """
        with cached(
            self._newer(newest_results(incoming.select(_RESULTS_SCHEMA.names)))
        ) as updates:
            self._holdings.append(
                prepare_holdings(incoming.join(updates, "response_id", "left_semi")),
                batch_id,
            )
            self._results.append(updates, batch_id)

    def holdings(self) -> DataFrame:
        """Return the holdings of each portfolio's current result."""
        current = self._in_force()
        return (
            self._partitions_of(current)
            .join(current, _RESULT_KEYS, "left_semi")
            .drop(BATCH_COLUMN)
        )

    def totals(self) -> DataFrame:
        """Return each portfolio's current result with its `holdings` count and amount totals, or 0 if it is empty."""
        current = self._in_force()
        aggregates = [
            F.count("*").alias("holdings"),
            *[total(name).alias(name) for name in HOLDING_AMOUNT_COLUMNS],
        ]
        sums = self._partitions_of(current).groupBy(_RESULT_KEYS).agg(*aggregates)
        zero_filled = [
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("holdings", *HOLDING_AMOUNT_COLUMNS)
        ]
        return current.join(sums, _RESULT_KEYS, "left").select(
            *_RESULTS_SCHEMA.names, *zero_filled
        )

    def _in_force(self) -> DataFrame:
        return newest_results(self._results.read())

    def _newer(self, incoming: DataFrame) -> DataFrame:
        """Return the results that are newer than all stored ones for their portfolio, excluding redeliveries."""
        if not self._results.exists():
            return incoming
        candidates = newest_results(self._results.matching(incoming)).unionByName(
            incoming, allowMissingColumns=True
        )
        order = [
            F.desc("snapshot_date"),
            F.desc("response_id"),
            F.asc_nulls_last(BATCH_COLUMN),
        ]
        return (
            first_per_key(candidates, ["portfolio_id"], order)
            .filter(F.col(BATCH_COLUMN).isNull())
            .drop(BATCH_COLUMN)
        )

    def _partitions_of(self, stored_results: DataFrame) -> DataFrame:
        """Read the holdings partitions for the results' batches. Collects at most one batch id per partition."""
        batch_ids = [
            row[BATCH_COLUMN]
            for row in stored_results.select(BATCH_COLUMN).distinct().collect()
        ]
        return self._holdings.read().filter(F.col(BATCH_COLUMN).isin(batch_ids))


def read_streamed_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Read the holdings of each portfolio's latest result, as maintained by `portfolio_snapshots`."""
    return SnapshotStore(spark, root).holdings()


def portfolio_snapshots(responses: DataFrame, root: str) -> StreamJob:
    """Maintain each portfolio's latest holdings. The job's table contains their totals.

    Malformed response bodies are quarantined, as are loose files outside a date folder.
    """
    snapshots = SnapshotStore(responses.sparkSession, root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        has_date = F.col("snapshot_date").isNotNull()
        with cached(parse_responses(batch.filter(has_date))) as parsed:
            snapshots.apply(results(parsed), batch_id)
            invalid = malformed(parsed)
            misplaced = (
                batch.filter(~has_date)
                .withColumn("outcome", F.lit(MISPLACED))
                .select(invalid.columns)
            )
            add_to_quarantine(invalid.union(misplaced), root, batch_id)

    return StreamJob(
        responses.writeStream.foreachBatch(process_batch), root, snapshots.totals
    )
