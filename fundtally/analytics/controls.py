"""Reconciliation checks across the register, holdings and ledger.

`entries` are current ledger entries, and `holdings` is a single snapshot.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fundtally.functions.entries import TRANSFER_TYPES
from fundtally.functions.instructions import has_ids
from fundtally.functions.money import TOLERANCE, total
from fundtally.operators.activity import position_activity
from fundtally.operators.funding import position_funding, position_totals, with_fanout
from fundtally.operators.ledger import filter_types
from fundtally.operators.register import drop_blank_rows
from fundtally.schemas import POSITION_KEYS, TOTAL


def _union_and_group_by_position(**sources: DataFrame) -> GroupedData:
    """Union the sources' rows that have ids and group by position, using one shuffle instead of pairwise joins."""
    tagged_dfs = [
        df.filter(has_ids()).withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    ).groupBy(*POSITION_KEYS)


def _count_source_rows(source: str) -> Column:
    return F.count_if(F.col("source") == source)


def position_coverage(
    register: DataFrame, holdings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return every position found in any source, with per-source row counts and its highest-priority coverage gap."""
    source_counts = _union_and_group_by_position(
        register=register, holdings=holdings, entries=entries
    ).agg(
        _count_source_rows("register").alias("register_count"),
        _count_source_rows("holdings").alias("holding_count"),
        _count_source_rows("entries").alias("entry_count"),
        total("market_value").alias("market_value"),
    )
    not_held = F.col("holding_count") == 0
    no_entries = F.col("entry_count") == 0
    coverage = (
        F.when(F.col("register_count") == 0, "unregistered")
        .when(not_held & no_entries, "register_only")
        .when(not_held, "not_held")
        .when(no_entries, "no_entries")
        .otherwise("complete")
    )
    return source_counts.select(
        *source_counts.columns[:-1], coverage.alias("coverage"), "market_value"
    )


def contribution_breaks(entries: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return positions whose net payments or payouts differ between the ledger and the holdings."""
    holding_totals = position_totals(
        holdings, ["total_contributions", "capital_returned"], "holding_count"
    )
    ledger_paid = F.col("buy") + F.col("contribution")
    ledger_returned = F.col("distribution") + F.col("sell")
    comparison = (
        position_activity(entries)
        .join(holding_totals, POSITION_KEYS)
        .select(
            *POSITION_KEYS,
            ledger_paid.alias("ledger_paid"),
            F.col("total_contributions").alias("held_paid"),
            (F.col("total_contributions") - ledger_paid).alias("paid_gap"),
            ledger_returned.alias("ledger_returned"),
            F.col("capital_returned").alias("held_returned"),
            (F.col("capital_returned") - ledger_returned).alias("returned_gap"),
            F.col("transfer_types").isNotNull().alias("has_transfers"),
        )
    )
    return comparison.filter(
        F.greatest(F.abs("paid_gap"), F.abs("returned_gap")) > TOLERANCE
    )


def _get_held_position_funding(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    return position_funding(register, holdings, adjustments).filter(
        F.col("holding_count").isNotNull()
    )


def commitment_breaks(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return positions whose commitment differs between the register and the platform, with both unfunded amounts."""
    comparison = _get_held_position_funding(register, holdings, adjustments).select(
        *POSITION_KEYS,
        "commitment",
        F.col("total_commitments").alias("platform_commitment"),
        (F.col("commitment") - F.col("total_commitments")).alias("commitment_gap"),
        F.col("unfunded_capital").alias("unfunded"),
        F.col("inception_unfunded").alias("platform_unfunded"),
    )
    return comparison.filter(F.abs("commitment_gap") > TOLERANCE)


def funded_flag_conflicts(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return positions that are flagged funded but still owe capital, or flagged unfunded but fully paid."""
    uncalled = F.col("commitment") - F.col("total_contributions")
    has_conflict = (F.col("commitment") > 0) & (
        F.col("is_open") != (uncalled > TOLERANCE)
    )
    return (
        _get_held_position_funding(register, holdings, adjustments)
        .filter(has_conflict)
        .select(
            *POSITION_KEYS,
            F.when(F.col("is_open"), "open_but_paid")
            .otherwise("closed_but_owing")
            .alias("conflict"),
            "commitment",
            F.col("total_contributions").alias("paid"),
            uncalled.alias("uncalled"),
        )
    )


def missing_transfer_adjustments(
    entries: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return positions that have a transfer but no adjustment for pre-transfer capital, or vice versa."""
    findings = _union_and_group_by_position(
        transfers=filter_types(entries, TRANSFER_TYPES), adjustments=adjustments
    ).agg(
        F.when(_count_source_rows("adjustments") == 0, "missing_adjustment")
        .when(_count_source_rows("transfers") == 0, "no_transfer")
        .alias("finding"),
        F.count("*").alias("row_count"),
        F.min("trade_date").alias("first_transfer"),
    )
    return findings.filter(F.col("finding").isNotNull())


def fanout_audit(
    register: DataFrame, holdings: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return join keys whose duplicate holdings or adjustments fan out report rows, with the overstated commitment."""
    register_totals = (
        drop_blank_rows(register)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.count("*").alias("register_count"),
            total("original_commitment").alias("committed"),
        )
    )
    extra_copies = F.col("fanout") - 1
    return (
        with_fanout(register_totals, holdings, adjustments)
        .filter(extra_copies > 0)
        .select(
            *POSITION_KEYS,
            "register_count",
            "holding_count",
            "adjustment_count",
            (F.col("register_count") * extra_copies).alias("extra_rows"),
            (F.col("committed") * extra_copies)
            .cast(TOTAL)
            .alias("overstated_commitment"),
        )
    )
