"""Test reconciliation rules on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from fundtally.errors import MissingColumnsError
from fundtally.operators.ledger import dedupe_latest, recent_entries
from fundtally.operators.register import conform_register, consolidate_positions
from tests.tables import make_df, values


def make_register_row(family, owner, **overrides):
    name_columns = {
        "top_owner": family,
        "account": f"{family} account",
        "instrument": "Fund",
        "investment": "Fund",
    }
    return (
        name_columns
        | {"owner_id": owner, "entity_id": owner and 10, "transaction_type": "Buy"}
        | overrides
    )


def of(owner, **overrides):
    return {"owner_id": owner, "entity_id": 10} | overrides


def ledger(spark, *rows):
    rows_with_ids = [of(1, txn_id=str(index)) | row for index, row in enumerate(rows)]
    return make_df(spark, "ledger_entries", rows_with_ids)


def test_dedupe_keeps_latest_posting_and_treats_null_date_as_latest(spark):
    posted_dates_by_txn = {
        "late old copy": ["2025-01-03", "2025-01-01"],
        "tie": ["2025-01-03", "2025-01-03"],
        "unposted": [None, "2025-01-03"],
        None: ["2025-01-01", "2025-01-02"],
    }
    rows = [
        {"txn_id": txn_id, "posted_date": posted_date, "value": arrival_order}
        for txn_id, posted_dates in posted_dates_by_txn.items()
        for arrival_order, posted_date in enumerate(posted_dates, 1)
    ]
    latest_values = dict(values(dedupe_latest(ledger(spark, *rows)), "txn_id", "value"))
    assert latest_values == {"late old copy": 1, "tie": 2, "unposted": 1, None: 2}


def test_lookback_filter_uses_restated_trade_date(spark):
    deliveries_df = ledger(
        spark,
        {
            "txn_id": "moved out",
            "posted_date": "2025-06-28",
            "trade_date": "2025-06-28",
        },
        {
            "txn_id": "moved out",
            "posted_date": "2025-06-29",
            "trade_date": "2025-06-24",
        },
        {"txn_id": "moved in", "posted_date": "2025-01-01", "trade_date": "2025-01-01"},
        {"txn_id": "moved in", "posted_date": "2025-06-29", "trade_date": "2025-06-25"},
    )
    assert values(
        recent_entries(deliveries_df, date(2025, 6, 30)), "txn_id", "days_old"
    ) == [("moved in", 5)]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="account, last_trade_date"):
        conform_register(
            make_df(spark, "register_rows", []).drop(
                "account", "advisor", "last_trade_date"
            )
        )
