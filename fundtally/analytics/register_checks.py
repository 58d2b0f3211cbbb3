"""Register checks for the advisory desks to review: duplicates, incorrect ids and causes of open status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids, match_name
from fundtally.functions.labels import OPEN, status_label
from fundtally.functions.text import normalize_group_name, is_false_like, simplify_name
from fundtally.operators.keyed import attach, semi_join, inner_join
from fundtally.operators.register import open_flags
from fundtally.operators.report import attach_open_flag, report_lines
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

_INVESTMENT_KEYS = ["top_owner", "instrument"]


def duplicate_instructions(register: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier instruction, each with the row to keep and the number of copies."""
    normalized_keys = {
        name: normalize_group_name(name)
        for name in ("top_owner", "account", "transaction_type")
    }
    normalized_keys["fund"] = normalize_group_name(match_name())
    exact_keys = ["original_commitment", "instruction_date"]
    rows = (
        register.dropna(subset=exact_keys)
        .withColumns(normalized_keys)
        .select("src_order", *exact_keys, *normalized_keys)
    )
    groups = rows.groupBy(*exact_keys, *normalized_keys).agg(
        F.min("src_order").alias("kept_order"), F.count("*").alias("copies")
    )
    has_duplicates = F.when(
        F.col("copies") > 1, (F.col("top_owner") != "") & (F.col("fund") != "")
    )
    duplicates = inner_join(
        rows, groups.filter(has_duplicates), [*exact_keys, *normalized_keys]
    )
    return duplicates.filter(F.col("src_order") != F.col("kept_order")).select(
        "src_order", "kept_order", "copies", "original_commitment"
    )


def fund_id_conflicts(register: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return rows whose instrument name matches exactly one platform fund but whose `entity_id` differs from that fund's."""
    funds = snapshots.select("entity_id", "security_name").dropna().distinct()
    name_lookup = funds.groupBy(simplify_name("security_name").alias("name")).agg(
        F.min("entity_id").alias("named_entity_id"),
        (F.min("entity_id") == F.max("entity_id")).alias("is_unique"),
    )
    rows = register.select(
        "src_order",
        *POSITION_KEYS,
        "instrument",
        simplify_name("instrument").alias("name"),
    )
    matched = inner_join(
        rows, name_lookup.filter(F.col("is_unique") & (F.col("name") != "")), ["name"]
    )
    return matched.filter(F.col("entity_id") != F.col("named_entity_id")).drop(
        "name", "is_unique"
    )


def open_causes(register: DataFrame) -> DataFrame:
    """For each Open line, return the most directly related unfunded row and how that row keeps it open.

    The cause 'missing_ids' marks lines that are open only because the report treats all rows with
    the same missing ids as a single position.
    """
    is_unfunded = is_false_like("fully_funded")
    open_positions = (
        register.filter(is_unfunded)
        .groupBy(*POSITION_KEYS)
        .agg(F.min("src_order").alias("in_position"))
    )
    lines = report_lines(register, "fully_funded").filter(
        F.col("top_owner").isNotNull()
    )
    lines = attach(lines, open_positions, POSITION_KEYS)
    is_position_open = F.col("in_position").isNotNull()
    open_investments = (
        lines.filter(is_position_open)
        .groupBy(*_INVESTMENT_KEYS)
        .agg(F.min("in_position").alias("in_family"))
    )
    cause = (
        F.when(is_unfunded, "own_flag")
        .when(is_position_open & has_ids(), "same_position")
        .when(is_position_open, "missing_ids")
        .otherwise("same_family")
    )
    flagged_order = F.coalesce(
        F.when(is_unfunded, F.col("src_order")), "in_position", "in_family"
    )
    return inner_join(lines, open_investments, _INVESTMENT_KEYS).select(
        "src_order",
        *_INVESTMENT_KEYS,
        cause.alias("cause"),
        flagged_order.alias("flagged_order"),
    )


def status_changes(old_register: DataFrame, new_register: DataFrame) -> DataFrame:
    """Return investments that were opened, closed, added or removed, for families present in both registers."""

    def get_flagged_lines(register: DataFrame, side: str) -> DataFrame:
        flagged = attach_open_flag(report_lines(register), open_flags(register))
        return flagged.filter(F.col("top_owner").isNotNull()).select(
            *_INVESTMENT_KEYS, F.col("position_open").alias(side)
        )

    combined_lines = get_flagged_lines(old_register, "old").unionByName(
        get_flagged_lines(new_register, "new"), allowMissingColumns=True
    )
    status_columns = [
        status_label(F.bool_or(side)).alias(f"{side}_status") for side in ("old", "new")
    ]
    statuses = materialize(
        combined_lines.groupBy(*_INVESTMENT_KEYS).agg(*status_columns)
    )
    old_status = F.col("old_status")
    new_status = F.col("new_status")
    family_counts = statuses.groupBy("top_owner").agg(
        F.least(F.count(old_status), F.count(new_status)).alias("on_each_side")
    )
    changed = semi_join(
        statuses.filter(~old_status.eqNullSafe(new_status)),
        family_counts.filter("on_each_side > 0"),
        ["top_owner"],
    )
    change_type = (
        F.when(old_status.isNull(), "added")
        .when(new_status.isNull(), "removed")
        .when(new_status == OPEN, "opened")
        .otherwise("closed")
    )
    return changed.withColumn("change", change_type)
