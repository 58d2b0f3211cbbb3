"""Test controls and metrics on small datasets with hand-calculated expected results."""

from datetime import date

from fundtally.queries import controls, register
from tests.tables import values, write_dataset


def entries(*rows):
    """Build ledger entries for fund 10 from (owner_id, type, trade_date, value) tuples."""
    columns = ("owner_id", "type", "trade_date", "value")
    return [
        dict(zip(columns, row), txn_id=f"T{index}", entity_id=10)
        for index, row in enumerate(rows)
    ]


def test_fully_reversed_contribution_counts_as_missed_capital_call(spark, tmp_path):
    calls = [
        (owner, "Contribution", f"2025-0{month}-01", month)
        for owner in range(1, 6)
        for month in (1, 2, 3)
    ]
    ledger = entries(
        *calls,
        (1, "(Cancellation) Contribution", "2025-02-03", -2),
        (2, "(Cancellation) Contribution", "2025-02-03", -0.5),
        (3, "Contribution", "2025-02-01", 2),
        (3, "(Cancellation) Contribution", "2025-02-03", -2),
    )
    missed_calls_df = controls.missed_capital_calls(
        spark, write_dataset(tmp_path, ledger_entries=ledger)
    )
    assert values(missed_calls_df, "owner_id", "call_date", "payers", "investors") == [
        (1, date(2025, 2, 1), 4, 5)
    ]


def test_each_sale_net_of_cancellations_is_attributed_to_one_instruction(
    spark, tmp_path
):
    instructions = [
        (1, "2025-03-01"),
        (2, "2025-01-01"),
        (2, "2025-03-01"),
        (3, "2025-01-01"),
        (3, "2025-03-01"),
    ]
    instructions += [(4, "2025-03-01")] * 2
    input_dir = write_dataset(
        tmp_path,
        register_rows=[
            {
                "owner_id": owner,
                "entity_id": 10,
                "transaction_type": "Sell",
                "instruction_date": instruction_date,
            }
            for owner, instruction_date in instructions
        ],
        ledger_entries=entries(
            (1, "Sell", "2025-04-01", 700),
            (1, "(Cancellation) Sell", "2025-04-02", -700),
            (2, "Sell", "2025-03-01", 90),
            (3, "Sell", "2025-02-01", 10),
            (3, "Sell", "2025-04-01", 60),
            (3, "(Cancellation) Sell", "2025-04-02", 30),
            (4, "Sell", "2025-02-28", 1),
            (4, "Sell", "2025-03-05", 40),
        ),
    )
    assert values(
        controls.sale_instruction_status(spark, input_dir),
        "src_order",
        "first_sale",
        "proceeds",
        "status",
    ) == [
        (1, None, 0, "not_executed"),
        (2, None, 0, "not_executed"),
        (3, date(2025, 3, 1), 90, "executed"),
        (4, date(2025, 2, 1), 10, "executed"),
        (5, date(2025, 4, 1), 30, "executed"),
        (6, date(2025, 3, 5), 40, "executed"),
        (7, date(2025, 3, 5), 0, "executed"),
    ]


def test_open_status_causes_identifies_source_flag_for_each_open_row(spark, tmp_path):
    rows = [
        ("Ash", 1, 10, "Yes"),
        ("Ash", 1, 10, "No"),
        ("Ash", 2, 10, "Yes"),
        ("Birch", 3, 10, "Yes"),
        ("Cedar", None, None, "No"),
        ("Elm", None, None, "Yes"),
    ]
    columns = ("top_owner", "owner_id", "entity_id", "fully_funded")
    input_dir = write_dataset(
        tmp_path,
        register_rows=[dict(zip(columns, row), instrument="Fund") for row in rows],
    )
    assert values(
        register.open_status_causes(spark, input_dir),
        "src_order",
        "cause",
        "flagged_order",
    ) == [
        (1, "same_position", 2),
        (2, "own_flag", 2),
        (3, "same_family", 2),
        (5, "own_flag", 5),
        (6, "missing_ids", 5),
    ]


def test_fund_id_conflict_requires_name_to_uniquely_match_another_fund(spark, tmp_path):
    funds = [
        (10, "Alder Fund II"),
        (11, "Birch Fund"),
        (12, "Shared Name"),
        (13, "Shared name"),
    ]
    register_funds = [
        (11, " alder fund, II"),
        (10, "Alder Fund II"),
        (10, "Shared Name"),
        (None, "Birch Fund"),
        (10, "Unknown"),
    ]
    input_dir = write_dataset(
        tmp_path,
        holding_snapshots=[
            {"entity_id": fund_id, "security_name": name} for fund_id, name in funds
        ],
        register_rows=[
            {"entity_id": fund_id, "instrument": name}
            for fund_id, name in register_funds
        ],
    )
    assert values(
        register.register_fund_id_conflicts(spark, input_dir),
        "src_order",
        "named_entity_id",
    ) == [(1, 10)]
