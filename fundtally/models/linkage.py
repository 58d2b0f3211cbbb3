"""Record linkage between desk workbook rows and stored register instructions.

The two registers are entered independently: ids are missing, names vary and dates are weeks apart.
Blocking rules generate candidate pairs by sorting the rows of each block by date and pairing rows
of equal rank. Each rule therefore yields at most one candidate per row, regardless of block size.
Candidates are scored on all fields, and two rows are linked when they are mutual best matches.
The process repeats on the unmatched rows, re-ranked without the linked ones, until an iteration
finds no new links.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.text import null_if_in, simplify_name
from fundtally.operators.keyed import first_per_key
from fundtally.operators.ordered import OrderedGroups
from fundtally.operators.similarity import trigram_similarity, trigrams
from fundtally.session import materialize, materialize_all

BLOCKING_RULES = {
    "position_and_amount": ["owner_id", "entity_id", "amount"],
    "position_and_trade": ["owner_id", "entity_id", "last_trade_date"],
    "position": ["owner_id", "entity_id"],
    "account_and_amount": ["account", "amount"],
    "owner_name_and_amount": ["owner_name", "amount"],
    "family_and_amount": ["family", "amount"],
    "family_and_fund_name": ["family", "fund_name"],
}

# (match, mismatch) weights for each comparison. A missing value scores 0.
MATCH_WEIGHTS = {
    "owner": (3, -5),
    "family": (1, -1),
    "fund_id": (2, -3),
    "fund_name": (2, -5),
    "amount": (3, -6),
    "trade": (3, -2),
    "time": (2, -4),
    "side": (0, -4),
}
MIN_MATCH_SCORE = 6
# (match, mismatch) thresholds. Values between the two are inconclusive and score 0.
_DATE_GAP_THRESHOLD_DAYS = (45, 120)
_NAME_SIMILARITY_THRESHOLDS = (0.6, 0.3)
_DESK_ROW_KEYS = ["file_id", "sheet", "row_no"]


def _features() -> Column:
    def clean_name(column: str) -> Column:
        return null_if_in(simplify_name(column), ("", "nan", "none"))

    return F.struct(
        "owner_id",
        "entity_id",
        clean_name("account").alias("account"),
        clean_name("legal_entity").alias("owner_name"),
        clean_name("top_owner").alias("family"),
        F.coalesce(clean_name("instrument"), clean_name("investment")).alias(
            "fund_name"
        ),
        clean_name("transaction_type").isin("buy", "newpos").alias("buys"),
        F.col("original_commitment").alias("amount"),
        "last_trade_date",
        F.coalesce("last_trade_date", "approval_date", "instruction_date").alias("day"),
    )


def _match_score(desk: Column, stored: Column) -> Column:
    def matches(field: str) -> Column:
        return desk[field] == stored[field]

    days_apart = F.abs(F.datediff(desk["day"], stored["day"]))
    name_similarity = F.when(matches("fund_name"), 1.0).otherwise(
        trigram_similarity(trigrams(desk["fund_name"]), trigrams(stored["fund_name"]))
    )
    comparisons = {
        "owner": F.coalesce(
            matches("owner_id"), matches("owner_name"), matches("account")
        ),
        "family": matches("family"),
        "fund_id": matches("entity_id"),
        "fund_name": F.when(
            matches("entity_id") | (name_similarity >= _NAME_SIMILARITY_THRESHOLDS[0]),
            True,
        ).when(name_similarity < _NAME_SIMILARITY_THRESHOLDS[1], False),
        "amount": matches("amount"),
        "trade": matches("last_trade_date"),
        "time": F.when(days_apart <= _DATE_GAP_THRESHOLD_DAYS[0], True).when(
            days_apart > _DATE_GAP_THRESHOLD_DAYS[1], False
        ),
        "side": matches("buys"),
    }
    return sum(
        F.when(comparisons[name], match_weight)
        .when(~comparisons[name], mismatch_weight)
        .otherwise(0)
        for name, (match_weight, mismatch_weight) in MATCH_WEIGHTS.items()
    )


def _blocking_key(fields: list[str]) -> Column:
    """Hash the fields into a blocking key, or return null if any of them is null."""
    values = [F.col("features")[name] for name in fields]
    return F.when(
        F.least(*[value.isNotNull() for value in values]), F.xxhash64(*values)
    )


def _generate_candidate_pairs(desk_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the candidate (`desk_row`, `src_order`) pairs, each with the first blocking rule that generated it."""
    blocked = desk_df.unionByName(stored_df, allowMissingColumns=True).select(
        "desk_row",
        "src_order",
        "features.day",
        F.col("src_order").isNull().alias("from_desk"),
        F.posexplode(F.array(*map(_blocking_key, BLOCKING_RULES.values()))).alias(
            "rule_no", "block"
        ),
    )
    groups = OrderedGroups(
        ["block", "rule_no", "from_desk"],
        [F.col("day").isNull(), "day", "desk_row", "src_order"],
    )
    ranked = groups.with_running(
        blocked.filter(F.col("block").isNotNull()), "turn", F.sum, F.lit(1)
    )
    pairs = ranked.groupBy("block", "rule_no", "turn").agg(
        F.max("desk_row").alias("desk_row"), F.max("src_order").alias("src_order")
    )
    complete_pairs = pairs.filter(
        F.col("desk_row").isNotNull() & F.col("src_order").isNotNull()
    )
    return complete_pairs.groupBy("desk_row", "src_order").agg(
        F.min("rule_no").alias("rule_no")
    )


def _select_links(desk_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    scored = (
        _generate_candidate_pairs(desk_df, stored_df)
        .join(desk_df.withColumnRenamed("features", "desk"), "desk_row")
        .join(stored_df.withColumnRenamed("features", "stored"), "src_order")
        .select(
            "desk_row",
            "src_order",
            "rule_no",
            _match_score(F.col("desk"), F.col("stored")).alias("score"),
        )
    )
    best_first = [F.desc("score"), "rule_no", "src_order", "desk_row"]
    best_matches = first_per_key(
        first_per_key(scored, ["desk_row"], best_first), ["src_order"], best_first
    )
    return best_matches.filter(F.col("score") >= MIN_MATCH_SCORE)


def link_registers(prepared: DataFrame, register: DataFrame) -> DataFrame:
    """Return each desk workbook row with the `src_order` of its matching stored row, or null if it is new.

    Each stored row is linked at most once. `rule` is the blocking rule that generated the pair and
    `score` is its match score.
    """
    desk_df, stored_df = materialize_all(
        prepared.select(
            F.struct(*_DESK_ROW_KEYS).alias("desk_row"), _features().alias("features")
        ),
        register.select("src_order", _features().alias("features")),
    )
    all_desk_rows = desk_df.select("desk_row")
    link_batches = [materialize(_select_links(desk_df, stored_df))]
    while not link_batches[-1].isEmpty():
        desk_df, stored_df = materialize_all(
            desk_df.join(link_batches[-1], "desk_row", "left_anti"),
            stored_df.join(link_batches[-1], "src_order", "left_anti"),
        )
        link_batches.append(materialize(_select_links(desk_df, stored_df)))
    rule = F.get(F.lit(list(BLOCKING_RULES)), "rule_no")
    return all_desk_rows.join(
        reduce(DataFrame.union, link_batches), "desk_row", "left"
    ).select("desk_row.*", "src_order", rule.alias("rule"), "score")
