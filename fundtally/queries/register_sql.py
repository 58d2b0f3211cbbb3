"""DuckDB SQL equivalents of the register queries."""

from fundtally.queries.common_sql import (
    CLOSING_HOLDINGS,
    HAS_POSITION_IDS,
    INSTRUCTIONS,
    IS_BUY,
    IS_PENDING,
    REPORT_LINES,
    MATCH_NAME,
    normalize_text,
    same_position,
    is_false_flag,
    strip,
    total,
)

REGISTER_PENDING_SPLIT = f"""
SELECT src_order, {IS_PENDING} AS pending, {strip("account")} AS account, {MATCH_NAME} AS match_name,
       {normalize_text("transaction_type")} AS transaction_type, {is_false_flag("initial_trade_executed")} AS not_executed,
       {is_false_flag("received")} AS not_received, {is_false_flag("fully_funded")} AS not_funded
FROM {INSTRUCTIONS}"""

SUBSCRIPTION_DATES = f"""
SELECT 'id' AS basis, owner_id, entity_id, NULL::VARCHAR AS top_owner, NULL::VARCHAR AS investment,
       first(approval_date ORDER BY src_order) FILTER (approval_date IS NOT NULL) AS subscription_date
FROM register_rows WHERE transaction_type = 'New Pos' AND NOT {IS_PENDING} AND {HAS_POSITION_IDS} GROUP BY 2, 3
UNION ALL
SELECT 'name', NULL, NULL, top_owner, {strip("investment")},
       first(approval_date ORDER BY src_order) FILTER (approval_date IS NOT NULL)
FROM register_rows WHERE transaction_type = 'New Pos' AND {IS_PENDING} AND top_owner IS NOT NULL GROUP BY 4, 5"""

SUBSCRIPTION_DATE_LOOKUP = f"""
WITH sources AS (
    SELECT *, {IS_PENDING} AS pending FROM register_rows
    WHERE transaction_type = 'New Pos' AND approval_date IS NOT NULL
), found AS (
    SELECT src_order,
           (SELECT arg_min(s.approval_date, s.src_order) FROM sources s
            WHERE NOT pending AND s.owner_id = r.owner_id AND s.entity_id = r.entity_id) AS by_id,
           (SELECT arg_min(s.approval_date, s.src_order) FROM sources s
            WHERE pending AND s.top_owner = r.top_owner
              AND {strip("s.investment")} IS NOT DISTINCT FROM {strip("r.instrument")}) AS by_name
    FROM {INSTRUCTIONS} r
)
SELECT src_order, coalesce(by_id, by_name) AS subscription_date,
       CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS found_by
FROM found"""


def _first(value: str) -> str:
    return f"first({value} ORDER BY src_order)"


def _first_nonblank(column: str) -> str:
    return f"coalesce({_first(strip(column))} FILTER ({strip(column)} <> ''), '')"


def _latest_buy_value(column: str) -> str:
    return f"first(r.{column} ORDER BY r.approval_date DESC NULLS LAST, src_order) FILTER ({IS_BUY}) AS {column}"


def _positions(pending: str, instrument: str, condition: str, group_keys: str) -> str:
    return f"""
SELECT min(src_order) AS first_order, {pending} AS pending,
       {_first("r.owner_id")} AS owner_id, {_first("r.entity_id")} AS entity_id,
       {_first(strip("account"))} AS account, {_first(strip(instrument))} AS instrument,
       {_first_nonblank("r.top_owner")} AS top_owner, {_first_nonblank("top_owner_id")} AS top_owner_id,
       {_first_nonblank("r.top_owner")} AS legal_entity, {_first_nonblank("advisor")} AS advisor,
       {total("original_commitment", IS_BUY)} AS original_commitment,
       {_latest_buy_value("instruction_date")}, {_latest_buy_value("approval_date")}, {_latest_buy_value("last_trade_date")},
       {_first("completed")} AS completed
FROM register_rows r WHERE {IS_PENDING} = {pending} AND {condition} GROUP BY {group_keys}"""


_NAMED = f"{strip('r.top_owner')} IS DISTINCT FROM '' AND {strip('investment')} IS DISTINCT FROM ''"

CONSOLIDATE_POSITIONS = f"""
{_positions("true", "investment", _NAMED, "r.top_owner, " + strip("investment"))}
UNION ALL
{_positions("false", "instrument", HAS_POSITION_IDS, "r.owner_id, r.entity_id")}"""

CONSOLIDATED_UNFUNDED = f"""
SELECT first_order, pending, owner_id, entity_id, top_owner, instrument, original_commitment,
       paid AS total_contributions, returned AS capital_returned,
       original_commitment - paid + returned AS unfunded_capital, market_value
FROM (
    SELECT p.*, market_value,
           (coalesce(total_contributions, 0) + coalesce(prior_calls, 0))::DECIMAL(38,4) AS paid,
           (coalesce(capital_returned, 0) + coalesce(prior_returned, 0))::DECIMAL(38,4) AS returned
    FROM ({CONSOLIDATE_POSITIONS}) p
    LEFT JOIN {CLOSING_HOLDINGS} h ON {same_position("p", "h")}
    LEFT JOIN transfer_adjustments a ON {same_position("p", "a")}
)"""

REGISTER_DUPLICATE_INSTRUCTIONS = f"""
SELECT src_order, min(src_order) OVER same AS kept_order, count(*) OVER same AS copies, original_commitment
FROM register_rows
WHERE {strip("top_owner")} <> '' AND {MATCH_NAME} <> ''
  AND original_commitment IS NOT NULL AND instruction_date IS NOT NULL
WINDOW same AS (
    PARTITION BY {normalize_text("top_owner")}, coalesce({normalize_text("account")}, ''), lower({MATCH_NAME}),
                 coalesce({normalize_text("transaction_type")}, ''), original_commitment, instruction_date
)
QUALIFY src_order > kept_order"""


def _normalize_name(name: str) -> str:
    return rf"nullif(regexp_replace(lower({name}), '[^\pL\pN]', '', 'g'), '')"


PENDING_NOW_HELD = f"""
SELECT *, count(*) OVER (PARTITION BY src_order) AS candidates
FROM (
    SELECT DISTINCT src_order, h.owner_id, h.entity_id
    FROM register_rows JOIN {CLOSING_HOLDINGS} h
      ON {_normalize_name("legal_entity")} = {_normalize_name("position_owner")}
     AND {_normalize_name("investment")} = {_normalize_name("security_name")}
    WHERE {IS_PENDING} AND h.owner_id IS NOT NULL AND h.entity_id IS NOT NULL
)"""

REGISTER_FUND_ID_CONFLICTS = f"""
SELECT src_order, owner_id, entity_id, instrument, named_entity_id
FROM register_rows JOIN (
    SELECT {_normalize_name("security_name")} AS name, min(entity_id) AS named_entity_id
    FROM holding_snapshots GROUP BY 1 HAVING count(DISTINCT entity_id) = 1
) ON name = {_normalize_name("instrument")}
WHERE entity_id <> named_entity_id"""

OPEN_STATUS_CAUSES = f"""
SELECT src_order, top_owner, instrument,
       CASE WHEN own IS NOT NULL THEN 'own_flag' WHEN in_position IS NULL THEN 'same_family'
            WHEN {HAS_POSITION_IDS} THEN 'same_position' ELSE 'missing_ids' END AS cause,
       coalesce(own, in_position, min(in_position) OVER (PARTITION BY top_owner, instrument)) AS flagged_order
FROM (
    SELECT *, CASE WHEN {is_false_flag("fully_funded")} THEN src_order END AS own,
           min(own) OVER (PARTITION BY owner_id, entity_id) AS in_position
    FROM {REPORT_LINES}
) WHERE top_owner IS NOT NULL QUALIFY flagged_order IS NOT NULL"""
