"""Transaction types and column expressions for register instructions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtally.functions.text import normalize_text, strip

# Register transaction types that commit capital; "New Pos" opens a position.
BUY_INSTRUCTIONS = ("Buy", "New Pos")
SUBSCRIPTION = "New Pos"
# Transaction types that withdraw capital; "Liquidate" closes the position.
SALE_INSTRUCTIONS = ("Sell", "Liquidate")
LIQUIDATION = "Liquidate"


def has_ids() -> Column:
    """Return whether the row has both an owner id and a fund id."""
    return F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull()


def is_unidentified() -> Column:
    """Return whether the owner id and the fund id are both null."""
    return F.col("owner_id").isNull() & F.col("entity_id").isNull()


def is_buy() -> Column:
    """Return whether the instruction commits capital."""
    return F.col("transaction_type").isin(*BUY_INSTRUCTIONS)


def is_sale() -> Column:
    """Return whether the instruction sells some or all of a position."""
    return F.col("transaction_type").isin(*SALE_INSTRUCTIONS)


def is_subscription() -> Column:
    """Return whether the instruction opens a new position."""
    return F.col("transaction_type") == SUBSCRIPTION


def is_pending() -> Column:
    """Return whether the platform has yet to receive the investment. Only a `received` value of 'false' counts."""
    return normalize_text("received").eqNullSafe("false")


def match_name() -> Column:
    """Return the fund name to match on: the manually entered name while pending, otherwise the platform's."""
    return strip(
        F.when(is_pending(), F.col("investment")).otherwise(F.col("instrument"))
    )


def first_non_null(value: Column) -> Column:
    """Aggregate to the first non-null value in register order."""
    return F.min_by(value, F.when(value.isNotNull(), F.col("src_order")))
