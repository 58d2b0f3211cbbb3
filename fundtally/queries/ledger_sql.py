"""DuckDB SQL equivalents of the ledger queries."""

from fundtally.queries.common_sql import (
    CURRENT_ENTRIES,
    ENTRY_COLUMNS,
    HAS_POSITION_IDS,
    current_entries,
    total,
)

_TYPES = {
    name.lower().replace(" ", "_"): name
    for name in (
        "Buy",
        "Contribution",
        "Distribution",
        "Sell",
        "Corporate Action",
        "Transfer In",
    )
}
_ACTIVITY_COLUMNS = [*_TYPES, "last_buy", "last_sell", "transfer_types"]
_CONTENT = ENTRY_COLUMNS.split(", ")[1:]


def _any_column_differs(table: str, other: str, columns: list[str]) -> str:
    return " OR ".join(
        f"{table}.{name} IS DISTINCT FROM {other}.{name}" for name in columns
    )


def _abs_total_for_type(entry_type: str) -> str:
    return total("abs(total)", f"type = '{entry_type}'")


def _totals_by_type(ledger_filter: str) -> str:
    return f"""
SELECT owner_id, entity_id, type, {total("value")} AS total, count(*) AS entries, max(trade_date) AS last_trade_date
FROM {current_entries(ledger_filter)}
WHERE {HAS_POSITION_IDS} AND type IS NOT NULL AND (type <> 'Distribution' OR return_of_capital IS DISTINCT FROM 0)
GROUP BY ALL"""


def position_activity_sql(ledger_filter: str) -> str:
    """Build the SQL that summarizes activity per position over the ledger rows matching `ledger_filter`."""
    net_totals = ", ".join(
        f"greatest({_abs_total_for_type(entry_type)} - {_abs_total_for_type('(Cancellation) ' + entry_type)}, 0) AS {name}"
        for name, entry_type in _TYPES.items()
    )
    return f"""
SELECT owner_id, entity_id, {net_totals},
       max(last_trade_date) FILTER (type IN ('Buy', 'Contribution')) AS last_buy,
       max(last_trade_date) FILTER (type IN ('Sell', 'Distribution')) AS last_sell,
       nullif(count(*) FILTER (type IN ('Corporate Action', 'Transfer In')), 0)::INTEGER AS transfer_types
FROM ({_totals_by_type(ledger_filter)}) GROUP BY owner_id, entity_id"""


LEDGER_TOTALS_BY_TYPE = _totals_by_type("true")

POSITION_ACTIVITY = position_activity_sql("true")

_PIVOTED = _TYPES | {
    f"cancelled_{name}": f"(Cancellation) {entry_type}"
    for name, entry_type in _TYPES.items()
}
_KNOWN_TYPES = str(list(_PIVOTED.values()))

LEDGER_TYPE_PIVOT = f"""
SELECT owner_id, entity_id, {", ".join(f"{_abs_total_for_type(entry_type)} AS {name}" for name, entry_type in _PIVOTED.items())},
       {total("abs(total)", f"NOT list_contains({_KNOWN_TYPES}, type)")} AS other_types
FROM ({LEDGER_TOTALS_BY_TYPE}) GROUP BY owner_id, entity_id"""

POSITION_ACTIVITY_INCREMENTAL = f"""
SELECT owner_id, entity_id,
       CASE WHEN b.buy IS NULL THEN 'inserted' WHEN a.buy IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       {", ".join(f"a.{name}" for name in _ACTIVITY_COLUMNS)}
FROM ({position_activity_sql("export_date < DATE '2025-06-01'")}) b FULL JOIN ({POSITION_ACTIVITY}) a USING (owner_id, entity_id)
WHERE {_any_column_differs("a", "b", _ACTIVITY_COLUMNS)}"""

_QUARTER_ENDS = [
    f"DATE '{year}-{month_day}'"
    for year in range(2022, 2026)
    for month_day in ("03-31", "06-30", "09-30", "12-31")
]

POSITION_ACTIVITY_BACKFILL = "\nUNION ALL\n".join(
    f"SELECT {quarter_end} AS known_on, * FROM ({position_activity_sql(f'export_date <= {quarter_end}')})"
    for quarter_end in _QUARTER_ENDS[:14]
)

LEDGER_HISTORY_STORE = f"""
SELECT export_date, count(*) AS row_count, count(DISTINCT txn_id) AS txn_ids, {total("value")} AS total_value,
       min(src_order) AS first_order, max(src_order) AS last_order
FROM ledger_entries GROUP BY export_date"""

LEDGER_HISTORY_COMPACT = f"""
SELECT {ENTRY_COLUMNS}, src_order, count(*) OVER id AS deliveries, min(export_date) OVER id AS first_export
FROM ledger_entries WINDOW id AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (id ORDER BY posted_date DESC NULLS FIRST, src_order DESC) = 1"""

LEDGER_DAILY_UPSERT = f"""
WITH winners AS (
    SELECT *, export_date >= DATE '2025-06-30' AS in_batch, bool_or(in_batch) OVER id AS delivered
    FROM ledger_entries WINDOW id AS (PARTITION BY txn_id)
    QUALIFY row_number() OVER (id ORDER BY posted_date DESC NULLS FIRST, in_batch DESC, src_order DESC) = 1
)
SELECT w.txn_id, {", ".join(f"w.{name}" for name in _CONTENT)},
       CASE WHEN h.src_order IS NULL THEN 'inserted' WHEN NOT delivered THEN 'untouched' WHEN NOT in_batch THEN 'stale'
            WHEN {_any_column_differs("w", "h", _CONTENT)} THEN 'updated' ELSE 'repeated' END AS action
FROM winners w
LEFT JOIN {current_entries("export_date < DATE '2025-06-30'")} h ON w.txn_id IS NOT DISTINCT FROM h.txn_id"""

LEDGER_LOOKBACK = f"""
SELECT {ENTRY_COLUMNS}, (DATE '2025-06-30' - trade_date)::INTEGER AS days_old
FROM {CURRENT_ENTRIES} WHERE trade_date BETWEEN DATE '2025-06-25' AND DATE '2025-06-30'"""

LEDGER_VERSION_HISTORY = f"""
WITH effective AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY src_order) AS step
    FROM ledger_entries e
    WHERE txn_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ledger_entries earlier
        WHERE earlier.txn_id = e.txn_id AND earlier.src_order < e.src_order AND e.posted_date IS NOT NULL
          AND (earlier.posted_date IS NULL OR earlier.posted_date > e.posted_date)
    )
), openings AS (
    SELECT e.* FROM effective e LEFT JOIN effective p ON p.txn_id = e.txn_id AND p.step = e.step - 1
    WHERE e.step = 1 OR {_any_column_differs("e", "p", _CONTENT)}
)
SELECT {ENTRY_COLUMNS}, (row_number() OVER id)::INTEGER AS version_no, export_date AS valid_from,
       lead(export_date) OVER id AS valid_to, (value - lag(value) OVER id)::DECIMAL(38,4) AS value_change
FROM openings WINDOW id AS (PARTITION BY txn_id ORDER BY src_order)"""

LEDGER_VALIDATION = rf"""
SELECT * FROM (
    SELECT src_order, unnest([
        CASE WHEN txn_id IS NULL THEN 'no_txn_id' END,
        CASE WHEN posted_date IS NULL THEN 'no_posted_date' END,
        CASE WHEN trade_date IS NULL THEN 'no_trade_date' END,
        CASE WHEN type IS NULL THEN 'no_type' END,
        CASE WHEN value IS NULL THEN 'no_value' END,
        CASE WHEN owner_id IS NULL OR entity_id IS NULL THEN 'no_position' END,
        CASE WHEN type = 'Distribution' AND return_of_capital IS NULL THEN 'no_return_of_capital' END,
        CASE WHEN NOT list_contains({_KNOWN_TYPES}, type) AND list_contains(
            {_KNOWN_TYPES.lower().replace(" ", "")}, regexp_replace(lower(type), '[\t-\r\x85\pZ]', '', 'g')
        ) THEN 'misspelt_type' END
    ]) AS problem, txn_id, export_date
    FROM ledger_entries
) WHERE problem IS NOT NULL"""
