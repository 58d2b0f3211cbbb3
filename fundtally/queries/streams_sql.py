"""Expected final results of the streaming jobs, as DuckDB SQL batch queries over the full tables."""

from fundtally.queries.common_sql import (
    CURRENT_ENTRIES,
    ENTRY_COLUMNS,
    HAS_POSITION_IDS,
    INSTRUCTIONS,
    IS_BUY,
    IS_PENDING,
    is_false_flag,
    total,
)
from fundtally.queries.ledger_sql import POSITION_ACTIVITY

STREAM_LATEST_TRANSACTIONS = f"SELECT {ENTRY_COLUMNS}, src_order FROM {CURRENT_ENTRIES}"

STREAM_POSITION_ACTIVITY = POSITION_ACTIVITY

STREAM_LOOKBACK_VOLUMES = f"""
SELECT trade_date + ahead::INTEGER AS window_end, type, count(*) AS versions, {total("abs(value)")} AS gross_value
FROM (SELECT DISTINCT {ENTRY_COLUMNS} FROM ledger_entries WHERE trade_date IS NOT NULL), range(6) days(ahead)
GROUP BY 1, 2"""

STREAM_POSITION_OPEN_FLAGS = f"""
SELECT owner_id, entity_id, count(*) AS instructions, bool_or({is_false_flag("fully_funded")}) AS is_open,
       first(approval_date ORDER BY src_order) FILTER (
           {HAS_POSITION_IDS} AND approval_date IS NOT NULL AND transaction_type = 'New Pos' AND NOT {IS_PENDING}
       ) AS subscription_date
FROM {INSTRUCTIONS} GROUP BY owner_id, entity_id"""

STREAM_UNREGISTERED_PAYMENTS = f"""
SELECT DISTINCT txn_id, owner_id, entity_id, type, trade_date, value
FROM ledger_entries ANTI JOIN register_rows USING (owner_id, entity_id)
WHERE txn_id IS NOT NULL AND {HAS_POSITION_IDS} AND type IN ('Buy', 'Contribution', 'Transfer In')"""

STREAM_INSTRUCTION_PAYMENTS = f"""
SELECT DISTINCT r.src_order AS instruction_order, txn_id, trade_date, owner_id, entity_id,
       (trade_date - instruction_date)::INTEGER AS days_after
FROM register_rows r JOIN ledger_entries USING (owner_id, entity_id)
WHERE {IS_BUY} AND txn_id IS NOT NULL AND type IN ('Buy', 'Contribution')
  AND trade_date - instruction_date BETWEEN 0 AND 30"""
