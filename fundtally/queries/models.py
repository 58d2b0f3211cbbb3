"""Machine learning queries: forecasting, classification, anomaly detection and record linkage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtally.models.anomalies import score_entries
from fundtally.models.call_forecast import backtest_calls
from fundtally.models.fund_matcher import assign_funds
from fundtally.models.funded_flag import score_open_positions
from fundtally.models.linkage import link_registers
from fundtally.quarters import previous_quarter_end
from fundtally.queries.defaults import CLOSING_DAY
from fundtally.sources.book import InputTables, DeskHabits
from fundtally.sources.register_workbooks import prepare_register


def capital_call_forecast(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Backtest the capital call forecast for the quarter containing `day` against the actual calls.

    The forecast uses only data delivered by the previous quarter end, as it would in cash planning.
    """
    tables = InputTables(spark, data_dir)
    return backtest_calls(
        tables.deliveries,
        tables.snapshots,
        tables.adjustments,
        previous_quarter_end(day),
    )


def funded_flag_model(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Compare each position's manually maintained open flag with the probability predicted from platform data.

    No position is scored by a model trained on its owner's flags, so a mismatch suggests a stale flag.
    """
    tables = InputTables(spark, data_dir)
    return score_open_positions(
        tables.register, tables.holdings(day), tables.adjustments, tables.entries
    )


def investment_entity_matcher(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DAY
) -> DataFrame:
    """Predict the fund of current-year instructions from their free-text names, training on earlier years.

    The row's own `entity_id` is included only for evaluation; the prediction uses the name alone.
    """
    tables = InputTables(spark, data_dir)
    return assign_funds(tables.register, tables.snapshots, date(day.year, 1, 1))


def ledger_entry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current ledger entry for amount and date anomalies that suggest a data entry error.

    `expected_size` is estimated from similar entries. Entries flagged for review have a `reason`.
    """
    tables = InputTables(spark, data_dir)
    return score_entries(tables.entries, tables.snapshots)


def register_row_linkage(
    spark: SparkSession, data_dir: str, habits: DeskHabits | None = None
) -> DataFrame:
    """Link rows from the desks' workbooks one-to-one to the stored instructions they duplicate.

    A row with a null `src_order` is unmatched and can be added to the register without creating a duplicate.
    """
    tables = InputTables(spark, data_dir, habits)
    return link_registers(prepare_register(tables.register_blocks), tables.register)
