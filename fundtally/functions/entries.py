"""Transaction types and column expressions for ledger entries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types covered by the reconciliation, keyed by the column that holds their total.
NETTED_TYPES = {
    "buy": "Buy",
    "contribution": "Contribution",
    "distribution": "Distribution",
    "sell": "Sell",
    "corporate_action": "Corporate Action",
    "transfer_in": "Transfer In",
}
PAYMENT_TYPES = ("Buy", "Contribution")
PAYOUT_TYPES = ("Sell", "Distribution")
TRANSFER_TYPES = ("Corporate Action", "Transfer In")
CANCELLATION_PREFIX = "(Cancellation) "

_UNPOSTED_RANK = 2**31 - 1


def cancellation_of(entry_type: str) -> str:
    """Return the transaction type that the platform uses to cancel the given type."""
    return CANCELLATION_PREFIX + entry_type


def with_cancellations(types: Sequence[str]) -> list[str]:
    """Return the given types followed by their cancellation types."""
    return [*types, *map(cancellation_of, types)]


def has_type(*types: str) -> Column:
    """Return whether the entry's type exactly matches one of the given types."""
    return F.col("type").isin(*types)


def signed_cash_amount(types: Sequence[str]) -> Column:
    """Return the absolute value for entries of these types, negated for their cancellations and null otherwise."""
    abs_value = F.abs("value")
    return F.when(has_type(*types), abs_value).when(
        has_type(*map(cancellation_of, types)), -abs_value
    )


def posting_rank() -> Column:
    """Return the sort key for a transaction's versions. Unposted versions rank as newer than all posted ones."""
    return F.coalesce(F.unix_date("posted_date"), F.lit(_UNPOSTED_RANK))


def latest_version(
    columns: Sequence[str],
    arrival_order: Sequence[str] = ("src_order",),
    among: Column | None = None,
) -> Column:
    """Aggregate to a struct of `columns` from the latest posted row, breaking ties by latest arrival.

    If `among` is given, only rows matching that condition are considered. The result is null if none match.
    """
    rank = F.struct(posting_rank(), *arrival_order)
    return F.max_by(F.struct(*columns), rank if among is None else F.when(among, rank))
