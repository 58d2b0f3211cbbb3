"""Transformations for the manually maintained register: one row per investment instruction, often several per position.

`src_order` is the row order in the register. It can be of any type that Spark can sort.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import (
    first_non_null,
    has_ids,
    is_buy,
    is_pending,
    is_subscription,
    match_name,
)
from fundtally.functions.money import total
from fundtally.functions.text import is_false_like, normalize_text, null_if_in, strip
from fundtally.schemas import POSITION_KEYS, REGISTER_SCHEMA, conform_schema

# Position-level attributes that may be populated on only some of a position's rows.
_SHARED_ATTRIBUTE_COLUMNS = ("top_owner", "top_owner_id", "advisor")


def is_blank_row(df: DataFrame) -> Column:
    """Return a predicate that is true when every column except `src_order` is null."""
    return reduce(
        and_, [F.col(name).isNull() for name in df.columns if name != "src_order"]
    )


def drop_blank_rows(register: DataFrame) -> DataFrame:
    """Drop blank rows. Rows that only lack ids are kept, since pending investments have no ids yet."""
    return register.filter(~is_blank_row(register))


def register_defaults() -> dict[str, Column]:
    """Return the default expression for each optional register column."""
    return {
        "legal_entity": F.col("top_owner"),
        "last_trade_date": F.col("first_trade_date"),
        **dict.fromkeys(
            ("top_owner_id", "advisor", "investment", "received"), F.lit("")
        ),
        **dict.fromkeys(
            ("initial_trade_executed", "fully_funded", "completed"), F.lit(None)
        ),
    }


def conform_register(df: DataFrame) -> DataFrame:
    """Conform a stored register to its schema. Missing columns are filled with defaults, except on blank rows."""
    missing_columns = set(REGISTER_SCHEMA.names) - set(df.columns)
    if "first_trade_date" not in df.columns:
        missing_columns.discard("last_trade_date")
    defaults = register_defaults()
    fill_values = {
        name: F.when(~is_blank_row(df), defaults[name])
        for name in missing_columns & defaults.keys()
    }
    return conform_schema(df, REGISTER_SCHEMA, "register_rows", fill_values)


def classify_instructions(register: DataFrame) -> DataFrame:
    """Return each instruction's cleaned names, its pending status, and which of its flags are false-like."""
    return drop_blank_rows(register).select(
        "src_order",
        is_pending().alias("pending"),
        strip("account").alias("account"),
        match_name().alias("match_name"),
        normalize_text("transaction_type").alias("transaction_type"),
        is_false_like("initial_trade_executed").alias("not_executed"),
        is_false_like("received").alias("not_received"),
        is_false_like("fully_funded").alias("not_funded"),
    )


def split_pending(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the register into pending instructions (not yet received by the platform) and all others."""
    return register.filter(is_pending()), register.filter(~is_pending())


def any_unfunded() -> Column:
    """Aggregate: true if any instruction is marked as not fully funded, which keeps a position open."""
    return F.bool_or(is_false_like("fully_funded"))


def sum_commitments() -> Column:
    """Aggregate: the total commitment of the buy instructions."""
    return total(F.when(is_buy(), F.col("original_commitment")))


def open_flags(register: DataFrame) -> DataFrame:
    """Return the instruction count, open flag and subscription date for each position.

    Null ids are grouped like any other value, so all rows without ids form one position. The
    register can be a streaming DataFrame.
    """
    subscription_date = F.when(
        is_subscription() & has_ids() & ~is_pending(), F.col("approval_date")
    )
    return (
        drop_blank_rows(register)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.count("*").alias("instructions"),
            any_unfunded().alias("is_open"),
            first_non_null(subscription_date).alias("subscription_date"),
        )
    )


def _first_approval_date() -> Column:
    return first_non_null(F.col("approval_date")).alias("subscription_date")


def subscription_dates_by_id(register: DataFrame) -> DataFrame:
    """Return the first approval date in register order (not necessarily the earliest) for each received position."""
    _, received = split_pending(register.filter(is_subscription()))
    return (
        received.filter(has_ids()).groupBy(*POSITION_KEYS).agg(_first_approval_date())
    )


def subscription_dates_by_name(register: DataFrame) -> DataFrame:
    """Return the first approval date in register order for each family's pending investments."""
    pending, _ = split_pending(register.filter(is_subscription()))
    pending_with_owner = pending.filter(F.col("top_owner").isNotNull())
    return pending_with_owner.groupBy(
        "top_owner", strip("investment").alias("investment")
    ).agg(_first_approval_date())


def union_subscription_dates(by_id: DataFrame, by_name: DataFrame) -> DataFrame:
    """Union the id-based and name-based subscription dates. `basis` indicates which keys are populated."""
    return (
        by_id.withColumn("basis", F.lit("id"))
        .unionByName(
            by_name.withColumn("basis", F.lit("name")), allowMissingColumns=True
        )
        .select("basis", *POSITION_KEYS, "top_owner", "investment", "subscription_date")
    )


def filter_identifiable(register: DataFrame) -> DataFrame:
    """Return the rows that can be assigned to a position: by name if pending, otherwise by id."""
    has_names = ~strip("top_owner").eqNullSafe("") & ~strip("investment").eqNullSafe("")
    return register.filter(F.when(is_pending(), has_names).otherwise(has_ids()))


def position_attributes() -> list[Column]:
    """Aggregates: a position's first row, and the first non-empty family and advisor across its rows."""
    first_row = F.min_by(
        F.struct(*POSITION_KEYS, "account", "instrument", "completed"), "src_order"
    )
    shared_attributes = [
        F.coalesce(first_non_null(null_if_in(F.col(name))), F.lit("")).alias(name)
        for name in _SHARED_ATTRIBUTE_COLUMNS
    ]
    return [
        F.min("src_order").alias("first_order"),
        first_row.alias("first_row"),
        *shared_attributes,
    ]


def latest_buy_dates() -> Column:
    """Aggregate: the dates of the most recently approved buy. Ties go to the first row in register order."""
    approval_date = F.col("approval_date")
    sort_key = F.struct(
        approval_date.isNull(), -F.unix_date(approval_date), "src_order"
    )
    return F.min_by(
        F.struct("instruction_date", "approval_date", "last_trade_date"),
        F.when(is_buy(), sort_key),
    )


def consolidate_positions(register: DataFrame) -> DataFrame:
    """Return one row per position, with its total commitment and the dates of its latest buy.

    Pending positions are keyed by family and investment name, and received positions by their pair of ids.
    """
    pending = F.col("pending")
    group_keys = {
        **{f"received_{name}": F.when(~pending, F.col(name)) for name in POSITION_KEYS},
        **{
            f"pending_{name}": F.when(pending, F.col(name))
            for name in ("top_owner", "instrument")
        },
    }
    positions = (
        filter_identifiable(register)
        .withColumns({"pending": is_pending(), "instrument": match_name()})
        .withColumns(group_keys)
        .withColumns(
            {name: strip(name) for name in ("account", *_SHARED_ATTRIBUTE_COLUMNS)}
        )
        .groupBy(*group_keys, pending)
        .agg(
            *position_attributes(),
            sum_commitments().alias("original_commitment"),
            latest_buy_dates().alias("latest_buy"),
        )
    )
    return positions.select(
        "first_order",
        "pending",
        *[f"first_row.{name}" for name in (*POSITION_KEYS, "account", "instrument")],
        "top_owner",
        "top_owner_id",
        F.col("top_owner").alias("legal_entity"),
        "advisor",
        "original_commitment",
        "latest_buy.*",
        "first_row.completed",
    )
