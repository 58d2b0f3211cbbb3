"""Match pending instructions to the platform's funds by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids, is_pending
from fundtally.functions.text import simplify_name
from fundtally.operators.keyed import attach, first_per_key, inner_join
from fundtally.operators.similarity import find_best_matches
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

MIN_SIMILARITY = 0.7

_NAME_COLUMNS = ["owner_name", "fund_name"]


def _normalize_name_columns(*columns: str) -> list[Column]:
    return [
        simplify_name(column).alias(name)
        for column, name in zip(columns, _NAME_COLUMNS)
    ]


def pending_now_held(register: DataFrame, holdings: DataFrame) -> DataFrame:
    """Suggest ids for pending instructions whose normalized owner and fund names match a holding."""
    held_positions = (
        holdings.filter(has_ids())
        .select(
            *POSITION_KEYS, *_normalize_name_columns("position_owner", "security_name")
        )
        .distinct()
    )
    pending = register.filter(is_pending()).select(
        "src_order", *_normalize_name_columns("legal_entity", "investment")
    )
    pending_with_names = pending.filter(
        (F.col("owner_name") != "") & (F.col("fund_name") != "")
    )
    with_candidate_count = attach(
        pending_with_names,
        held_positions.groupBy(*_NAME_COLUMNS).agg(F.count("*").alias("candidates")),
        _NAME_COLUMNS,
    )
    return inner_join(with_candidate_count, held_positions, _NAME_COLUMNS).select(
        "src_order", *POSITION_KEYS, "candidates"
    )


def name_candidates(
    register: DataFrame, snapshots: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Suggest a fund for each pending instruction by fuzzy matching its manually entered investment name."""
    pending_names = register.filter(is_pending()).select(
        "src_order", simplify_name("investment").alias("text")
    )
    fund_names = snapshots.select("entity_id", "security_name").dropna().distinct()
    funds = fund_names.withColumn("text", simplify_name("security_name"))
    funds = materialize(first_per_key(funds, ["text"], ["entity_id", "security_name"]))
    matches = find_best_matches(pending_names, funds, min_similarity)
    suggestions = attach(matches, funds.withColumnRenamed("text", "match"), ["match"])
    return inner_join(pending_names, suggestions, ["text"]).select(
        "src_order", "entity_id", "security_name", "similarity"
    )
