"""DuckDB reference SQL for the reconciliation controls."""

from fundtally.queries.common_sql import (
    CLOSING_HOLDINGS,
    CURRENT_ENTRIES,
    HAS_POSITION_IDS,
    INSTRUCTIONS,
    POSITION_FUNDING,
    signed_amount,
    same_position,
    total,
)
from fundtally.queries.ledger_sql import POSITION_ACTIVITY

POSITION_COVERAGE = f"""
SELECT owner_id, entity_id,
       coalesce(r.n, 0) AS register_count, coalesce(h.n, 0) AS holding_count, coalesce(e.n, 0) AS entry_count,
       CASE WHEN r.n IS NULL THEN 'unregistered' WHEN h.n IS NULL AND e.n IS NULL THEN 'register_only'
            WHEN h.n IS NULL THEN 'not_held' WHEN e.n IS NULL THEN 'no_entries' ELSE 'complete' END AS coverage,
       coalesce(worth, 0) AS market_value
FROM (SELECT owner_id, entity_id, count(*) AS n FROM register_rows GROUP BY ALL) r
FULL JOIN (SELECT owner_id, entity_id, count(*) AS n, sum(market_value) AS worth FROM {CLOSING_HOLDINGS} GROUP BY ALL) h
    USING (owner_id, entity_id)
FULL JOIN (SELECT owner_id, entity_id, count(*) AS n FROM {CURRENT_ENTRIES} GROUP BY ALL) e USING (owner_id, entity_id)
WHERE {HAS_POSITION_IDS}"""

CONTRIBUTION_BREAKS = f"""
SELECT owner_id, entity_id,
       buy + contribution AS ledger_paid, held_paid, held_paid - ledger_paid AS paid_gap,
       distribution + sell AS ledger_returned, held_returned, held_returned - ledger_returned AS returned_gap,
       transfer_types IS NOT NULL AS has_transfers
FROM ({POSITION_ACTIVITY}) JOIN (
    SELECT owner_id, entity_id,
           {total("total_contributions")} AS held_paid, {total("capital_returned")} AS held_returned
    FROM {CLOSING_HOLDINGS} GROUP BY ALL
) USING (owner_id, entity_id)
WHERE abs(paid_gap) > 1 OR abs(returned_gap) > 1"""

COMMITMENT_BREAKS = f"""
SELECT owner_id, entity_id, commitment, platform_commitment, commitment - platform_commitment AS commitment_gap,
       unfunded, platform_unfunded
FROM {POSITION_FUNDING} WHERE is_held AND abs(commitment - platform_commitment) > 1"""

FUNDED_FLAG_CONFLICTS = f"""
SELECT owner_id, entity_id,
       CASE WHEN NOT is_open AND commitment - paid > 1 THEN 'closed_but_owing'
            WHEN is_open AND commitment - paid <= 1 THEN 'open_but_paid' END AS conflict,
       commitment, paid, commitment - paid AS uncalled
FROM {POSITION_FUNDING} WHERE is_held AND commitment > 0 AND conflict IS NOT NULL"""

MISSING_TRANSFER_ADJUSTMENTS = f"""
WITH transfers AS (SELECT * FROM {CURRENT_ENTRIES} WHERE type IN ('Transfer In', 'Corporate Action'))
SELECT owner_id, entity_id, 'missing_adjustment' AS finding, count(*) AS row_count, min(trade_date) AS first_transfer
FROM transfers ANTI JOIN transfer_adjustments USING (owner_id, entity_id) WHERE {HAS_POSITION_IDS} GROUP BY 1, 2
UNION ALL
SELECT owner_id, entity_id, 'no_transfer', count(*), NULL
FROM transfer_adjustments ANTI JOIN transfers USING (owner_id, entity_id) WHERE {HAS_POSITION_IDS} GROUP BY 1, 2"""

REPORT_FANOUT_AUDIT = f"""
WITH registered AS (
    SELECT owner_id, entity_id, count(*) AS register_count, {total("original_commitment")} AS committed
    FROM {INSTRUCTIONS} GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM {CLOSING_HOLDINGS} h WHERE {same_position("r", "h")}) AS holding_count,
              (SELECT count(*) FROM transfer_adjustments a WHERE {same_position("r", "a")}) AS adjustment_count
    FROM registered r
)
SELECT owner_id, entity_id, register_count, holding_count, adjustment_count,
       register_count * (factor - 1) AS extra_rows, (committed * (factor - 1))::DECIMAL(38,4) AS overstated_commitment
FROM (SELECT *, greatest(holding_count, 1) * greatest(adjustment_count, 1) AS factor FROM counted) WHERE factor > 1"""


def _unreversed_entries(kind: str) -> str:
    """Return a subquery for the entries and cancellations of type `kind` left unpaired after LIFO matching."""
    return f"""(
    SELECT * FROM (
        SELECT *, sum(step) OVER (PARTITION BY alike ORDER BY trade_date, step DESC, src_order) AS height
        FROM (
            SELECT *, CASE WHEN type = '{kind}' THEN 1 ELSE -1 END AS step,
                   (owner_id, entity_id, abs(value), if(txn_id IS NULL OR value IS NULL, src_order, NULL)) AS alike
            FROM {CURRENT_ENTRIES} WHERE type IN ('{kind}', '(Cancellation) {kind}') AND {HAS_POSITION_IDS} AND trade_date IS NOT NULL
        )
    )
    WINDOW in_time AS (PARTITION BY alike ORDER BY trade_date, step DESC, src_order)
    QUALIFY CASE WHEN step = 1 THEN height = min(height) OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                 ELSE height < least(0, min(height) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) END
)"""


MISSED_CAPITAL_CALLS = f"""
WITH payments AS (
    SELECT DISTINCT owner_id, entity_id, trade_date AS call_date
    FROM {_unreversed_entries("Contribution")} WHERE type = 'Contribution'
), due AS (
    SELECT owner_id, entity_id, call_date, payers, count(*) OVER (PARTITION BY entity_id, call_date) AS investors
    FROM (SELECT owner_id, entity_id, min(call_date) AS since, max(call_date) AS until FROM payments GROUP BY ALL)
    JOIN (SELECT entity_id, call_date, count(*) AS payers FROM payments GROUP BY ALL) USING (entity_id)
    WHERE call_date BETWEEN since AND until
)
SELECT * FROM due ANTI JOIN payments USING (owner_id, entity_id, call_date)
WHERE payers >= 3 AND payers * 2 > investors"""

SALE_INSTRUCTION_STATUS = f"""
SELECT *, CASE WHEN first_sale IS NULL THEN 'not_executed'
               WHEN transaction_type = 'Liquidate' AND remaining_value > 1 THEN 'still_held'
               ELSE 'executed' END AS status
FROM (
    SELECT r.src_order, r.owner_id, r.entity_id, transaction_type, instruction_date,
           min(trade_date) FILTER (type = 'Sell') AS first_sale,
           greatest({total(signed_amount("Sell"), "is_first_of_day")}, 0) AS proceeds, coalesce(min(worth), 0) AS remaining_value
    FROM (
        SELECT *,
               src_order = min(src_order) OVER (PARTITION BY owner_id, entity_id, instruction_date) AS is_first_of_day,
               min(instruction_date) OVER (
                   PARTITION BY owner_id, entity_id ORDER BY instruction_date
                   RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
               ) AS next_instruction
        FROM register_rows
        WHERE {HAS_POSITION_IDS} AND instruction_date IS NOT NULL AND transaction_type IN ('Sell', 'Liquidate')
    ) r
    LEFT JOIN {_unreversed_entries("Sell")} e ON {same_position("r", "e")}
        AND trade_date >= instruction_date AND trade_date < coalesce(next_instruction, DATE 'infinity')
    LEFT JOIN (SELECT owner_id, entity_id, sum(market_value) AS worth FROM {CLOSING_HOLDINGS} GROUP BY ALL) h
        ON {same_position("r", "h")}
    GROUP BY 1, 2, 3, 4, 5
)"""
