"""Maintain a table of each position's latest known amounts by upserting new holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids
from fundtally.functions.money import total
from fundtally.operators.funding import HOLDING_AMOUNT_COLUMNS
from fundtally.schemas import DATE, LONG, POSITION_KEYS, TEXT, TOTAL, schema_of
from fundtally.sinks.tables import read_current_table, replace_table

_FIGURES_SCHEMA = schema_of(
    owner_id=LONG,
    entity_id=LONG,
    snapshot_date=DATE,
    **dict.fromkeys(HOLDING_AMOUNT_COLUMNS, TOTAL),
    action=TEXT
)


def initialize_figures(holdings: DataFrame, root: str) -> None:
    """Seed the table under `root` from a historical snapshot, unless it already has rows."""
    if read_current_table(holdings.sparkSession, root, _FIGURES_SCHEMA).isEmpty():
        upsert_holdings(holdings, root)


def upsert_holdings(holdings: DataFrame, root: str) -> DataFrame:
    """Upsert holdings into the table under `root`, and return it with the `action` applied to each position.

    Incoming amounts overwrite stored ones. Positions absent from `holdings` are carried forward.
    """
    existing = read_current_table(holdings.sparkSession, root, _FIGURES_SCHEMA)
    incoming = (
        holdings.filter(has_ids())
        .groupBy(*POSITION_KEYS)
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            *[total(name).alias(name) for name in HOLDING_AMOUNT_COLUMNS]
        )
    )
    figures = F.struct("snapshot_date", *HOLDING_AMOUNT_COLUMNS)
    joined = existing.select(*POSITION_KEYS, figures.alias("old")).join(
        incoming.select(*POSITION_KEYS, figures.alias("new")), POSITION_KEYS, "full"
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "carried")
        .when(
            old.dropFields("snapshot_date") == new.dropFields("snapshot_date"),
            "unchanged",
        )
        .otherwise("updated")
    )
    merged = joined.select(
        *POSITION_KEYS, F.coalesce(new, old).alias("figures"), action.alias("action")
    )
    return replace_table(merged.select(*POSITION_KEYS, "figures.*", "action"), root)
