"""SQL fragments shared by the `*_sql` modules.

Those modules are DuckDB reference implementations of the queries. They run against views named after
the tables and use the default dates. They favor clarity over scalability, and the tests compare the
Spark jobs against their results.
"""

ENTRY_COLUMNS = "txn_id, posted_date, trade_date, owner_id, entity_id, type, value, return_of_capital"
HAS_POSITION_IDS = "owner_id IS NOT NULL AND entity_id IS NOT NULL"
IS_BUY = "transaction_type IN ('Buy', 'New Pos')"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({strip(expr)})"


def is_false_flag(flag: str) -> str:
    """Return a predicate that checks whether a flag is one of the accepted spellings of false."""
    return (
        f"coalesce({normalize_text(flag)} IN ('false', '0', '0.0', 'no', 'n'), false)"
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL for a filtered sum that defaults to 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(38,4)"


def same_position(left_alias: str, right_alias: str) -> str:
    """Return a null-safe join condition on the position keys."""
    return " AND ".join(
        f"{left_alias}.{key} IS NOT DISTINCT FROM {right_alias}.{key}"
        for key in ("owner_id", "entity_id")
    )


def signed_amount(*entry_types: str) -> str:
    """Return SQL for the absolute value of entries of the given types, negated for their cancellations."""
    cases = " ".join(
        f"WHEN '{name}' THEN abs(value) WHEN '(Cancellation) {name}' THEN -abs(value)"
        for name in entry_types
    )
    return f"CASE type {cases} END"


def current_entries(condition: str = "true") -> str:
    """Return a subquery for the latest version of each transaction among the rows matching `condition`."""
    return f"""(
    SELECT * FROM ledger_entries WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_date DESC NULLS FIRST, src_order DESC) = 1
)"""


CURRENT_ENTRIES = current_entries()
PAID_IN = signed_amount("Buy", "Contribution")
PAID_OUT = signed_amount("Sell", "Distribution")
IS_PENDING = f"coalesce({normalize_text('received')} = 'false', false)"
MATCH_NAME = strip(f"CASE WHEN {IS_PENDING} THEN investment ELSE instrument END")
CLOSING_HOLDINGS = (
    "(SELECT * FROM holding_snapshots WHERE snapshot_date = DATE '2025-06-30')"
)

INSTRUCTIONS = """(
    SELECT * FROM register_rows
    WHERE coalesce(owner_id, entity_id) IS NOT NULL OR original_commitment IS NOT NULL
       OR coalesce(instruction_date, approval_date, last_trade_date) IS NOT NULL
       OR coalesce(top_owner, top_owner_id, legal_entity, advisor, account, instrument, investment,
                   transaction_type, initial_trade_executed, received, fully_funded, completed) IS NOT NULL
)"""

REPORT_LINES = f"""(
    SELECT * REPLACE (
        CASE WHEN {strip("account")} NOT IN ('nan', 'None') THEN {strip("account")} ELSE '' END AS account,
        CASE WHEN owner_id IS NULL AND entity_id IS NULL AND coalesce({strip("instrument")}, '') IN ('', 'nan')
             THEN {strip("investment")} ELSE {strip("instrument")} END AS instrument
    ) FROM {INSTRUCTIONS}
)"""

POSITION_FUNDING = f"""(
    SELECT *, coalesce(contributed, 0) + coalesce(called_before, 0) AS paid,
           commitment - paid + coalesce(returned, 0) + coalesce(returned_before, 0) AS unfunded
    FROM (
        SELECT owner_id, entity_id, {total("original_commitment", IS_BUY)} AS commitment,
               bool_or({is_false_flag("fully_funded")}) AS is_open, min(src_order) AS first_order
        FROM register_rows WHERE {HAS_POSITION_IDS} GROUP BY ALL
    ) LEFT JOIN (
        SELECT owner_id, entity_id, true AS is_held, {total("market_value")} AS worth,
               sum(total_contributions) AS contributed, sum(capital_returned) AS returned,
               {total("total_commitments")} AS platform_commitment, {total("inception_unfunded")} AS platform_unfunded
        FROM {CLOSING_HOLDINGS} GROUP BY ALL
    ) USING (owner_id, entity_id) LEFT JOIN (
        SELECT owner_id, entity_id, sum(prior_calls) AS called_before, sum(prior_returned) AS returned_before
        FROM transfer_adjustments GROUP BY ALL
    ) USING (owner_id, entity_id)
)"""
