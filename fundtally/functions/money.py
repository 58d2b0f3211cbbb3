"""Exact arithmetic on dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtally.schemas import TOTAL

# Differences of up to this many dollars are treated as rounding errors.
TOLERANCE = 1


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null if there are none."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def net_cancellations(gross: Column, cancelled: Column) -> Column:
    """Subtract cancellations from a gross total, flooring the result at zero."""
    return F.greatest(gross - cancelled, F.lit(0)).cast(TOTAL)


def add_prior_capital(amount: Column | str, prior: Column | str) -> Column:
    """Add capital flows from before the position was on the platform to the platform's amount."""
    return (coalesce_zero(amount) + coalesce_zero(prior)).cast(TOTAL)


def unfunded_capital(commitment: str, contributions: str, returned: str) -> Column:
    """Compute the capital that a fund may still call. Returned capital is recallable."""
    return (F.col(commitment) - F.col(contributions) + F.col(returned)).cast(TOTAL)


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(
        F.col(denominator) > 0,
        F.col(numerator).cast("double") / F.col(denominator).cast("double"),
    )
