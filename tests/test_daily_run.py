"""End-to-end tests of the daily run from raw files to delivered report, covering the CLI and failure handling."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from fundtally.cli import main
from fundtally.queries.files import (
    holdings_current_snapshot,
    ledger_export_audit,
    ledger_export_load,
    register_layout_drift,
    register_prepare,
    register_workbook_cells,
)
from fundtally.queries.ledger import ledger_refresh
from fundtally.sinks.report_sheets import read_sheet
from fundtally.sources.book import DeskHabits
from tests import plain_readers as plain
from tests.tables import (
    ADJUSTMENT_HEADERS,
    LEDGER_HEADERS,
    REGISTER_HEADERS,
    collect_dicts,
    make_result_body,
    read_stored_rows,
    values,
    make_workbook,
)

RUN_DATE = date(2025, 7, 10)
NEXT_RUN_DATE = date(2025, 7, 11)


def make_ledger_export(trade_date):
    return make_workbook(
        {
            "Sheet1": [
                LEDGER_HEADERS,
                ["T1", trade_date, trade_date, 1, 10, "Contribution", -400, None],
            ]
        }
    )


def make_register_workbook(received_header="Received", **options):
    headers = [
        received_header if header == "Received" else header
        for header in REGISTER_HEADERS
    ]
    names = ["Ash", "7", "Ash Trust", "Ida", "A-1", "Fund", "Fund"]
    row = [
        1,
        10,
        *names,
        "New Pos",
        1000,
        45658,
        45659,
        None,
        True,
        False,
        False,
        False,
    ]
    return make_workbook(
        {
            "Alternatives": [headers, row],
            "Historical": [headers],
            "CA,TI": [ADJUSTMENT_HEADERS],
        },
        **options,
    )


def land_files(folder, files):
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)


@pytest.fixture
def inbox(tmp_path):
    """Create a landing directory with one valid file and one synthetic malformed file per source."""
    holdings = make_result_body(
        {"direct_owner_id": 1, "node_id": 10, "fund_contributions": 400}
    ).encode()
    files = {
        "ledger_exports/export_date=2025-07-10/feed.xlsx": make_ledger_export(
            "2025-07-08"
        ),
        "ledger_exports/export_date=2025-07-10/cut short.xlsx": make_ledger_export(
            "2025-07-09"
        )[:-40],
        "register_workbooks/east desk.xlsx": make_register_workbook(),
        "register_workbooks/old/west + north.xlsx": make_workbook(
            {"Alternatives": [["Account"], ["B-2"]]}
        ),
        "holdings_responses/snapshot_date=2025-07-09/firm.json": holdings,
        "holdings_responses/snapshot_date=2025-07-10/firm.json": b"<html>busy</html>",
    }
    land_files(tmp_path / "inbox", files)
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_cli_applies_header_mapping_and_writes_report(spark, inbox, output):
    land_files(
        inbox,
        {
            "register_workbooks/east desk.xlsx": make_register_workbook(
                "On the platform?"
            )
        },
    )
    options = [
        "--day",
        str(RUN_DATE),
        "--header",
        "On the platform?=Received",
        "--csv",
        "--workbooks",
        "firm",
    ]
    assert main(["daily", inbox, output, *options]) == 0
    (csv_row,) = collect_dicts(read_sheet(spark, f"{output}/sheets", "Open"))
    (workbook_path,) = Path(output).rglob("*.xlsx")
    (workbook_row,) = plain.get_records(
        plain.sheets_of(workbook_path.read_bytes())["Open"]
    ).values()
    assert csv_row["Open Reason"] == workbook_row["Open Reason"] == "Not Received"


def test_cli_saves_query_result(spark, inbox, output):
    assert (
        main(
            [
                "holdings_current_snapshot",
                inbox,
                "--day",
                "2025-07-16",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert [
        (row["snapshot_date"], row["owner_id"]) for row in read_stored_rows(output)
    ] == [(date(2025, 7, 9), 1)]


def test_prunes_response_partitions_outside_request_period(spark, inbox, settings):
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    land_files(
        inbox, {"holdings_responses/snapshot_date=2025-01-01/firm.json": b" " * 2_000}
    )
    assert values(holdings_current_snapshot(spark, inbox, RUN_DATE), "owner_id") == [
        (1,)
    ]


def test_scans_workbooks_regardless_of_layout(spark, inbox):
    land_files(inbox, {"register_workbooks/no workbook.xlsx": b"made-up junk"})
    accounts = register_workbook_cells(spark, inbox).filter("header = 'Account'")
    assert values(accounts, "value", "row_no", "column_no") == [
        ("A-1", 2, 7),
        ("B-2", 2, 1),
    ]


def test_export_outside_date_partition_raises(spark, inbox):
    land_files(inbox, {"ledger_exports/stray.xlsx": make_ledger_export("2025-07-08")})
    with pytest.raises(
        Exception, match="stray.xlsx is not in a folder named export_date="
    ):
        ledger_export_audit(spark, inbox)


def land_export(inbox, name, content, at):
    land_files(inbox, {f"ledger_exports/export_date=2025-07-10/{name}.xlsx": content})
    os.utime(f"{inbox}/ledger_exports/export_date=2025-07-10/{name}.xlsx", (at, at))


def test_loads_modified_exports_and_skips_moved_exports(spark, inbox, output, tmp_path):
    def load_trade_days(folder):
        return [
            trade_date.day
            for (trade_date,) in values(
                ledger_export_load(spark, str(folder), output), "trade_date"
            )
        ]

    assert load_trade_days(inbox) == [8]
    land_export(inbox, "cut short", make_ledger_export("2025-07-09"), at=1_000)
    assert load_trade_days(inbox) == [8, 9]
    updated_export = make_workbook(
        {
            "Sheet1": [
                LEDGER_HEADERS,
                ["T2", None, "2025-07-06"],
                ["T3", None, "2025-07-07"],
            ]
        }
    )
    land_export(inbox, "feed", updated_export, at=2_000)
    assert load_trade_days(inbox) == [6, 7, 8, 9]
    assert load_trade_days(
        shutil.copytree(inbox, tmp_path / "else where", copy_function=shutil.copy)
    ) == [6, 7, 8, 9]


@pytest.mark.parametrize("job", [ledger_export_load, ledger_refresh])
def test_incremental_run_reads_only_new_exports(spark, tmp_path, output, settings, job):
    """Detect rereads by setting binaryFile.maxLength so Spark fails on any file larger than the new exports."""

    def make_single_entry_export(txn_id):
        return make_workbook({"Sheet1": [LEDGER_HEADERS, [txn_id]]})

    def run_job(folder, max_file_size):
        settings({"spark.sql.sources.binaryFile.maxLength": str(max_file_size)})
        return [
            txn_id for (txn_id,) in values(job(spark, str(folder), output), "txn_id")
        ]

    inbox = tmp_path / "in box"
    new_export_size = len(make_single_entry_export("N1"))
    land_export(inbox, "old feed", make_single_entry_export("an old one"), at=1_000)
    land_export(inbox, "old junk", b"made-up junk" * new_export_size, at=1_000)
    assert run_job(inbox, 10**6) == run_job(inbox, 0) == ["an old one"]
    land_export(inbox, "new + first", make_single_entry_export("N1"), at=1_000)
    assert run_job(inbox, new_export_size) == ["N1", "an old one"]

    # Files in a copied directory are read once to identify them as duplicates, then skipped on later runs.
    inbox_copy = shutil.copytree(inbox, tmp_path / "copy", copy_function=shutil.copy)
    assert run_job(inbox_copy, 10**6) == ["N1", "an old one"]
    land_export(inbox_copy, "new + second", make_single_entry_export("N2"), at=1_000)
    assert run_job(inbox_copy, new_export_size) == ["N1", "N2", "an old one"]
    assert len(read_stored_rows(f"{output}/quarantine")) == 1


def test_breaks_export_date_ties_by_latest_arrival(spark, inbox, output):
    for name, mtime, expected in [
        ("m", 2_000, "m"),
        ("z", 1_000, "m"),
        ("a", 3_000, "a"),
        ("b", 3_000, "b"),
    ]:
        land_export(
            inbox,
            name,
            make_workbook(
                {"Sheet1": [LEDGER_HEADERS, ["T1", None, None, 1, 10, name]]}
            ),
            mtime,
        )
        assert values(ledger_refresh(spark, inbox, output), "type") == [(expected,)]


def test_renamed_header_and_1904_dates_are_detected_and_handled_by_options(
    spark, inbox
):
    headers = [*REGISTER_HEADERS, "account ", "Note", "Note"]
    sheets = {"Alternatives": [headers, [1, *[None] * 19, "x"]], "Historical": []}
    land_files(
        inbox, {"register_workbooks/old/west + north.xlsx": make_workbook(sheets)}
    )
    land_files(
        inbox,
        {
            "register_workbooks/east desk.xlsx": make_register_workbook(
                "Received in Custody", dates_1904=True
            )
        },
    )
    findings = register_layout_drift(spark, inbox)
    assert values(
        findings.filter("sheet = 'Alternatives'"),
        "header",
        "finding",
        "stands_for",
        "affected_rows",
    ) == [
        ("Documentation Approval Date", "dates_1904", None, 1),
        ("Instruction Date", "dates_1904", None, 1),
        ("Last Trade Date", "dates_1904", None, 0),
        ("Note", "unknown", None, 0),
        ("Received", "missing", None, 1),
        ("Received in Custody", "reworded", "Received", 1),
        ("account ", "unknown", None, 0),
    ]
    assert values(findings.filter("sheet = 'Historical'"), "affected_rows") == [
        (0,)
    ] * (5 + len(REGISTER_HEADERS))

    options = DeskHabits({"Received in Custody": "Received"}, dates_1904=True)
    assert values(register_prepare(spark, inbox), "received", "instruction_date") == [
        ("", date(2025, 1, 1))
    ]
    assert values(
        register_prepare(spark, inbox, habits=options), "received", "instruction_date"
    ) == [("False", date(2029, 1, 2))]
