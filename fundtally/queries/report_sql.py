"""DuckDB SQL equivalents of the report queries."""

from fundtally.queries.common_sql import (
    INSTRUCTIONS,
    REPORT_LINES,
    MATCH_NAME,
    normalize_text,
    same_position,
    is_false_flag,
    total,
)
from fundtally.queries.ledger_sql import position_activity_sql
from fundtally.queries.register_sql import SUBSCRIPTION_DATE_LOOKUP

REPORT_OPEN_STATUS = f"""
SELECT *, CASE WHEN top_owner IS NULL THEN NULL
               WHEN bool_or(position_open) OVER (PARTITION BY top_owner, instrument) THEN 'Open'
               ELSE 'Closed' END AS status
FROM (
    SELECT src_order, top_owner, instrument,
           bool_or({is_false_flag("fully_funded")}) OVER (PARTITION BY owner_id, entity_id) AS position_open
    FROM {REPORT_LINES}
)"""

OPEN_REASONS = f"""
WITH asking AS (
    SELECT l.src_order, lower(l.instrument) AS fund, lower(l.account) AS account, {normalize_text("l.top_owner")} AS family,
           CASE WHEN l.account = '' OR l.instrument = '' THEN 'owner' ELSE 'account' END AS basis
    FROM {REPORT_LINES} l JOIN ({REPORT_OPEN_STATUS}) USING (src_order) WHERE status IS DISTINCT FROM 'Closed'
), known AS (
    SELECT lower({MATCH_NAME}) AS fund, {normalize_text("account")} AS account, {normalize_text("top_owner")} AS family,
           CASE WHEN {is_false_flag("initial_trade_executed")} THEN 1 WHEN {is_false_flag("received")} THEN 2
                WHEN {is_false_flag("fully_funded")} THEN 3 ELSE 4 END AS stage
    FROM {INSTRUCTIONS}
), matches AS (
    SELECT src_order, stage FROM asking a JOIN known k ON a.fund IS NOT DISTINCT FROM k.fund AND a.account = k.account
    WHERE basis = 'account'
    UNION ALL
    SELECT src_order, stage
    FROM asking a JOIN known k ON a.fund IS NOT DISTINCT FROM k.fund AND a.family IS NOT DISTINCT FROM k.family
    WHERE basis = 'owner'
)
SELECT src_order, CASE WHEN count(stage) = 0 THEN 'none' ELSE basis END AS matched_by,
       ['In Buy Process', 'Not Received', 'Unfunded Capital', ''][coalesce(min(stage), 4)] AS open_reason
FROM asking LEFT JOIN matches USING (src_order) GROUP BY src_order, basis"""


def _unfunded_capital(day: str) -> str:
    return f"""
SELECT src_order, owner_id, entity_id, original_commitment, paid AS total_contributions, returned AS capital_returned,
       coalesce(original_commitment - paid + returned, fallback) AS unfunded_capital,
       coalesce(market_value, fallback) AS market_value
FROM (
    SELECT r.*, market_value, CASE WHEN r.owner_id IS NULL AND r.entity_id IS NULL THEN 0 END AS fallback,
           (coalesce(total_contributions, 0) + coalesce(prior_calls, 0))::DECIMAL(38,4) AS paid,
           (coalesce(capital_returned, 0) + coalesce(prior_returned, 0))::DECIMAL(38,4) AS returned
    FROM {INSTRUCTIONS} r
    LEFT JOIN (SELECT * FROM holding_snapshots WHERE snapshot_date = DATE '{day}') h ON {same_position("r", "h")}
    LEFT JOIN transfer_adjustments a ON {same_position("r", "a")}
)"""


def _last_dates(ledger_filter: str) -> str:
    return f"""
SELECT src_order, account, instrument,
       CASE WHEN transfer_types IS NULL THEN 'Yes' ELSE 'No' END AS has_all_transactions,
       max(instruction_date) OVER holding AS last_instruction_date,
       max(greatest(last_trade_date, last_buy, last_sell)) OVER holding AS last_trade_date, last_buy, last_sell
FROM {REPORT_LINES} LEFT JOIN ({position_activity_sql(ledger_filter)}) USING (owner_id, entity_id)
WINDOW holding AS (PARTITION BY account, instrument)"""


def _format_date(table: str, column: str) -> str:
    return f"coalesce(strftime({table}.{column}, '%m/%d/%Y'), '') AS {column}"


def _report(day: str, ledger_filter: str) -> str:
    return f"""
SELECT src_order, status, r.top_owner, top_owner_id, legal_entity, advisor, d.account, d.instrument, open_reason,
       has_all_transactions, {_format_date("d", "last_instruction_date")}, {_format_date("d", "last_trade_date")},
       {_format_date("s", "subscription_date")}, u.original_commitment, total_contributions, unfunded_capital,
       capital_returned, market_value, {_format_date("d", "last_buy")}, {_format_date("d", "last_sell")}
FROM register_rows r
JOIN ({_unfunded_capital(day)}) u USING (src_order)
JOIN ({REPORT_OPEN_STATUS}) USING (src_order)
JOIN ({_last_dates(ledger_filter)}) d USING (src_order)
JOIN ({SUBSCRIPTION_DATE_LOOKUP}) s USING (src_order)
LEFT JOIN ({OPEN_REASONS}) USING (src_order)
WHERE r.top_owner IS NOT NULL"""


def _publication_summary(day: str, run_values: str) -> str:
    return f"""
SELECT run_no, DATE '{day}' AS report_date, action, summary.*
FROM (VALUES {run_values}) runs(run_no, action), (
    SELECT count(*) FILTER (status = 'Open') AS open_rows, count(*) FILTER (status = 'Closed') AS closed_rows,
           {total("unfunded_capital", "status = 'Open'")} AS open_unfunded,
           count(*) FILTER (last_buy <> '') AS rows_with_buy
    FROM ({_report(day, f"export_date <= DATE '{day}'")})
) summary"""


UNFUNDED_CAPITAL = _unfunded_capital("2025-06-30")

REPORT_LAST_DATES = _last_dates("true")

POSITION_REPORT = _report("2025-06-30", "true")

DAILY_REPORT_PUBLISH = f"""
{_publication_summary("2025-03-31", "(1, 'published')")}
UNION ALL
{_publication_summary("2025-06-30", "(2, 'published'), (3, 'kept')")}"""

REPORT_SHEETS_EXPORT = f"""
SELECT status AS sheet,
       row_number() OVER (
           PARTITION BY status
           ORDER BY top_owner, account, instrument NULLS LAST, has_all_transactions = 'No',
                    try_strptime(last_instruction_date, '%m/%d/%Y') NULLS FIRST, src_order
       ) AS line_no,
       src_order, top_owner, account, instrument, has_all_transactions, last_instruction_date
FROM ({POSITION_REPORT})"""

REPORT_RUN_AUDIT = f"""
SELECT (SELECT count(*) FROM register_rows) AS input_rows,
       (SELECT count(*) FROM register_rows) - (SELECT count(*) FROM {INSTRUCTIONS}) AS blank_rows,
       count(*) AS report_rows,
       count(*) FILTER (status = 'Open') AS open_rows,
       count(*) FILTER (status = 'Closed') AS closed_rows,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (matched_by = 'none') AS no_match,
       count(*) FILTER (open_reason = 'In Buy Process') AS in_buy_process,
       count(*) FILTER (open_reason = 'Not Received') AS not_received,
       count(*) FILTER (open_reason = 'Unfunded Capital') AS unfunded,
       count(*) FILTER (matched_by <> 'none' AND open_reason = '') AS no_reason
FROM ({UNFUNDED_CAPITAL})
JOIN ({REPORT_OPEN_STATUS}) USING (src_order)
LEFT JOIN ({OPEN_REASONS}) USING (src_order)"""
