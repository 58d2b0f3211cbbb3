"""DuckDB SQL equivalents of the exact measure queries."""

from fundtally.queries.common_sql import (
    CLOSING_HOLDINGS,
    CURRENT_ENTRIES,
    HAS_POSITION_IDS,
    IS_BUY,
    PAID_IN,
    PAID_OUT,
    POSITION_FUNDING,
    normalize_text,
    total,
)
from fundtally.queries.report_sql import OPEN_REASONS, REPORT_OPEN_STATUS

_ADVISOR = f"coalesce({normalize_text('advisor')}, '')"
_EXPOSURE = """
    count(*) AS positions, count(DISTINCT entity_id) AS funds,
    sum(commitment) AS commitment, sum(unfunded) AS unfunded"""

OPEN_EXPOSURE_ROLLUP = f"""
WITH exposed AS (
    SELECT {_ADVISOR} AS advisor, coalesce({normalize_text("top_owner")}, '') AS top_owner, f.entity_id, commitment, unfunded
    FROM {POSITION_FUNDING} f JOIN register_rows ON src_order = first_order WHERE is_open
)
SELECT 'family' AS level, advisor, top_owner, {_EXPOSURE} FROM exposed GROUP BY advisor, top_owner
UNION ALL SELECT 'advisor', advisor, NULL, {_EXPOSURE} FROM exposed GROUP BY advisor
UNION ALL SELECT 'firm', NULL, NULL, {_EXPOSURE} FROM exposed HAVING count(*) > 0"""

TOP_UNFUNDED_POSITIONS = f"""
SELECT entity_id, (row_number() OVER (fund ORDER BY unfunded DESC, owner_id))::INTEGER AS place, owner_id, unfunded,
       sum(unfunded) OVER fund AS fund_unfunded, unfunded::DOUBLE / fund_unfunded::DOUBLE AS share
FROM {POSITION_FUNDING} WHERE is_open AND unfunded > 0
WINDOW fund AS (PARTITION BY entity_id) QUALIFY place <= 5"""

OPEN_POSITION_AGING = f"""
SELECT {_ADVISOR} AS advisor, open_reason,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 365 THEN 'over 365' WHEN age > 90 THEN '91-365'
            WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_band,
       count(*) AS instructions, {total("original_commitment")} AS commitment, max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2025-06-30' - instruction_date AS age FROM register_rows)
JOIN ({REPORT_OPEN_STATUS}) USING (src_order) JOIN ({OPEN_REASONS}) USING (src_order)
WHERE status = 'Open' GROUP BY 1, 2, 3"""

_PAYMENT_DAYS = f"""(
    SELECT *, sum(paid) OVER (PARTITION BY owner_id, entity_id ORDER BY trade_date) AS paid_to_date
    FROM (
        SELECT owner_id, entity_id, trade_date, sum({PAID_IN}) AS paid
        FROM {CURRENT_ENTRIES} WHERE {HAS_POSITION_IDS} AND trade_date IS NOT NULL AND {PAID_IN} IS NOT NULL GROUP BY ALL
    )
)"""

FUNDING_PROGRESS = f"""
SELECT *, CASE WHEN committed_to_date > 0 THEN paid_to_date::DOUBLE / committed_to_date::DOUBLE END AS funded_share
FROM (
    SELECT *, coalesce((
        SELECT sum(original_commitment) FROM register_rows r
        WHERE r.owner_id = d.owner_id AND r.entity_id = d.entity_id AND {IS_BUY}
          AND (instruction_date IS NULL OR instruction_date <= d.trade_date)
    ), 0) AS committed_to_date
    FROM {_PAYMENT_DAYS} d
)"""

COMMITMENT_DRAWDOWN = f"""
WITH days AS {_PAYMENT_DAYS}, buys AS (
    SELECT *, sum(original_commitment) OVER (
        PARTITION BY owner_id, entity_id ORDER BY instruction_date NULLS LAST, src_order
    ) AS needed
    FROM register_rows WHERE {HAS_POSITION_IDS} AND {IS_BUY} AND original_commitment > 0
)
SELECT src_order, owner_id, entity_id, original_commitment,
       least(greatest(coalesce(net, 0) - (needed - original_commitment), 0), original_commitment) AS allocated,
       original_commitment - allocated AS remaining,
       (SELECT min(trade_date) FROM days d
        WHERE d.owner_id = b.owner_id AND d.entity_id = b.entity_id AND paid_to_date >= needed) AS funded_on
FROM buys b
LEFT JOIN (SELECT owner_id, entity_id, sum(paid) AS net FROM days GROUP BY ALL) USING (owner_id, entity_id)"""

HOLDINGS_ROLL_FORWARD = f"""
WITH periods AS (
    SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS period_start, snapshot_date AS period_end
    FROM (SELECT DISTINCT snapshot_date FROM holding_snapshots) QUALIFY period_start IS NOT NULL
), held AS (
    SELECT period_end, owner_id, entity_id, period_start,
           CASE WHEN min(snapshot_date) = period_end THEN 'new'
                WHEN max(snapshot_date) = period_start THEN 'gone' ELSE 'held' END AS presence,
           {total("market_value", "snapshot_date = period_start")} AS opening_value,
           {total("market_value", "snapshot_date = period_end")} AS closing_value
    FROM periods JOIN holding_snapshots ON snapshot_date IN (period_start, period_end)
    WHERE {HAS_POSITION_IDS} GROUP BY 1, 2, 3, 4
), moved AS (
    SELECT period_end, owner_id, entity_id, sum({PAID_IN}) AS inflow, sum({PAID_OUT}) AS outflow
    FROM periods JOIN {CURRENT_ENTRIES} ON trade_date > period_start AND trade_date <= period_end GROUP BY ALL
)
SELECT held.*, coalesce(inflow, 0) AS paid_in, coalesce(outflow, 0) AS paid_out,
       closing_value - opening_value - paid_in + paid_out AS gain
FROM held LEFT JOIN moved USING (period_end, owner_id, entity_id)"""

FUND_QUARTERLY_FLOWS = f"""
WITH flows AS (
    SELECT entity_id, owner_id, date_trunc('quarter', trade_date)::DATE AS quarter_start,
           {PAID_IN} AS inflow, {PAID_OUT} AS outflow
    FROM {CURRENT_ENTRIES} WHERE entity_id IS NOT NULL AND trade_date IS NOT NULL AND coalesce(inflow, outflow) IS NOT NULL
), quarters AS (
    SELECT entity_id,
           unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM flows GROUP BY entity_id
)
SELECT *, sum(paid_out - paid_in) OVER (PARTITION BY entity_id ORDER BY quarter_start) AS net_to_date
FROM (
    SELECT entity_id, quarter_start, {total("inflow")} AS paid_in, {total("outflow")} AS paid_out,
           count(DISTINCT owner_id) AS owners
    FROM quarters LEFT JOIN flows USING (entity_id, quarter_start) GROUP BY ALL
)"""

POSITION_MULTIPLES = f"""
SELECT *, CASE WHEN paid_in > 0 THEN capital_returned::DOUBLE / paid_in::DOUBLE END AS returned_multiple,
       CASE WHEN paid_in > 0 THEN (capital_returned + market_value)::DOUBLE / paid_in::DOUBLE END AS total_multiple,
       CASE WHEN sum(paid_in) OVER fund > 0
            THEN (sum(capital_returned + market_value) OVER fund)::DOUBLE / (sum(paid_in) OVER fund)::DOUBLE
       END AS fund_total_multiple
FROM (
    SELECT owner_id, entity_id, {total("paid")} AS paid_in, {total("returned")} AS capital_returned,
           {total("market_value")} AS market_value
    FROM (
        SELECT owner_id, entity_id, true AS is_held, total_contributions AS paid, capital_returned AS returned,
               market_value
        FROM {CLOSING_HOLDINGS}
        UNION ALL SELECT owner_id, entity_id, false, prior_calls, prior_returned, NULL FROM transfer_adjustments
    ) WHERE {HAS_POSITION_IDS} GROUP BY 1, 2 HAVING bool_or(is_held)
) WINDOW fund AS (PARTITION BY entity_id)"""

LATE_ENTRY_PROFILE = f"""
SELECT entity_id, count(*) AS entries, count(*) FILTER (delay > 5) AS missed,
       {total("abs(value)", "delay > 5")} AS missed_value,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (
    SELECT *, (export_date - trade_date)::INTEGER AS delay FROM ledger_entries
    WHERE src_order IN (SELECT min(src_order) FROM ledger_entries WHERE txn_id IS NOT NULL GROUP BY txn_id)
) WHERE entity_id IS NOT NULL AND trade_date IS NOT NULL GROUP BY entity_id"""

SUBSCRIPTION_CYCLE_TIMES = f"""
SELECT {_ADVISOR} AS advisor, count(*) AS subscriptions, count(to_approval) AS approved, count(to_payment) AS paid,
       median(to_approval)::DOUBLE AS median_days_to_approval, median(to_payment)::DOUBLE AS median_days_to_payment
FROM (
    SELECT advisor,
           CASE WHEN approval_date >= instruction_date THEN approval_date - instruction_date END AS to_approval,
           (SELECT min(trade_date) FROM {CURRENT_ENTRIES} e
            WHERE e.owner_id = r.owner_id AND e.entity_id = r.entity_id AND type IN ('Buy', 'Contribution')
              AND trade_date >= r.instruction_date) - instruction_date AS to_payment
    FROM register_rows r WHERE transaction_type = 'New Pos' AND instruction_date IS NOT NULL
) GROUP BY 1"""

APPROX_BUSY_FUNDS = """
SELECT entity_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ledger_entries WHERE entity_id IS NOT NULL GROUP BY entity_id QUALIFY estimated_rows * 200 >= total_rows"""
