"""Check the queries over workbooks and JSON responses against row-by-row reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from fundtally.queries import controls, files, ledger, report_sql, streams
from tests import plain_readers as plain
from tests.plain_sql import run_sql
from tests.tables import (
    REGISTER_HEADERS,
    assert_same_rows,
    select_fields,
    read_table,
    write_dataset,
)


def test_ledger_export_load(result_of, data_dir):
    assert_same_rows(
        result_of(files.ledger_export_load), plain.read_export_rows(data_dir)
    )


def test_ledger_export_audit(result_of, data_dir):
    expected, first_id_by_content = [], {}
    for file in sorted(
        read_table(data_dir, "ledger_exports"), key=lambda file: file["file_id"]
    ):
        content = file["content"]
        outcome = plain.classify_export(content)
        row_count = (
            len(plain.get_records(plain.read_first_sheet(content)))
            if outcome in ("usable", "empty")
            else None
        )
        audit_fields = {
            "outcome": outcome,
            "data_rows": row_count,
            "copy_of": first_id_by_content.get(content),
        }
        expected.append(select_fields(file, ["file_id", "export_date"]) | audit_fields)
        first_id_by_content.setdefault(content, file["file_id"])
    assert_same_rows(result_of(files.ledger_export_audit), expected)


def test_ledger_feed_gaps(result_of, data_dir):
    def date_range(start, end):
        return {start + timedelta(offset) for offset in range((end - start).days + 1)}

    required, covered = set(), set()
    for file in read_table(data_dir, "ledger_exports"):
        export_date = file["export_date"]
        feed = file["file_name"].replace(f"{export_date:%Y%m%d}", "*")
        required |= {
            (feed, day)
            for day in date_range(export_date - timedelta(5), date(2025, 7, 10))
        }
        if plain.classify_export(file["content"]) in ("usable", "empty"):
            covered |= {
                (feed, day)
                for day in date_range(export_date - timedelta(5), export_date)
            }
    gaps = result_of(files.ledger_feed_gaps)
    gap_days = [
        (gap["feed"], day)
        for gap in gaps
        for day in date_range(gap["first_day"], gap["last_day"])
    ]
    assert gaps
    assert sorted(gap_days) == sorted(required - covered)
    assert sum(gap["days"] for gap in gaps) == len(gap_days)


def reference_refreshed_ledger(folder):
    return plain.get_current_transactions(
        read_table(folder, "ledger_entries") + plain.read_export_rows(folder)
    )


def test_ledger_refresh(result_of, data_dir):
    expected = [
        select_fields(row, plain.LEDGER_COLUMNS)
        | {"origin": "export" if "file_id" in row else "history"}
        for row in reference_refreshed_ledger(data_dir)
    ]
    assert_same_rows(result_of(ledger.ledger_refresh), expected)


def test_stream_ledger_exports(result_of, data_dir):
    rows = plain.read_export_rows(data_dir)
    deliveries = Counter(row["txn_id"] for row in rows)
    expected = [
        select_fields(row, [*plain.LEDGER_COLUMNS, "file_id", "row_no"])
        | {"deliveries": deliveries[row["txn_id"]]}
        for row in plain.get_current_transactions(rows)
    ]
    assert_same_rows(result_of(streams.stream_ledger_exports), expected)


def test_register_layout_drift(result_of, data_dir):
    header_map = {header.lower(): header for header in REGISTER_HEADERS} | {
        "first trade date": "Last Trade Date"
    }
    expected = []
    for file in read_table(data_dir, "register_workbooks"):
        sheets = plain.sheets_of(file["content"]) or {}
        for sheet in sheets.keys() & {"Alternatives", "Historical"}:
            headers, records = (
                set(sheets[sheet].get(1, {}).values()),
                plain.get_records(sheets[sheet]).values(),
            )
            missing = set(REGISTER_HEADERS) - headers
            expected += [
                (file["file_id"], sheet, header, "missing", None, len(records))
                for header in missing
            ]
            for header in headers - set(REGISTER_HEADERS):
                normalized = header.strip().lower()
                canonical = (
                    "Received"
                    if normalized.startswith("received in ")
                    else header_map.get(normalized)
                )
                finding = (
                    ("reworded", canonical)
                    if canonical in missing
                    else ("unknown", None)
                )
                non_null_count = sum(record[header] is not None for record in records)
                expected.append(
                    (file["file_id"], sheet, header, *finding, non_null_count)
                )
    assert expected
    assert Counter(
        tuple(row.values()) for row in result_of(files.register_layout_drift)
    ) == Counter(expected)


def read_register_cells(folder):
    return [
        dict(
            file_id=file["file_id"],
            sheet=sheet,
            row_no=n,
            column_no=col,
            header=rows.get(1, {}).get(col),
            value=text,
        )
        for file in read_table(folder, "register_workbooks")
        for sheet, rows in (plain.sheets_of(file["content"]) or {}).items()
        for n, row in rows.items()
        if n > 1
        for col, text in row.items()
    ]


def test_register_workbook_cells(result_of, data_dir):
    assert_same_rows(
        result_of(files.register_workbook_cells), read_register_cells(data_dir)
    )


def test_register_cell_rejects(result_of, data_dir):
    expected = [
        cell | {"expected": plain.infer_column_type(cell["header"])}
        for cell in read_register_cells(data_dir)
        if cell["sheet"] in plain.REGISTER_SHEETS
        and plain.parse_cell(cell["header"] or "", cell["value"]) is None
    ]
    assert_same_rows(result_of(files.register_cell_rejects), expected)


def test_register_workbook_audit(result_of, data_dir):
    expected = []
    for file in read_table(data_dir, "register_workbooks"):
        outcome, sheets = plain.classify_register(file["content"]), plain.sheets_of(
            file["content"]
        )
        counts = [
            len(plain.get_records(sheets[name])) if outcome == "accepted" else None
            for name in plain.REGISTER_SHEETS
        ]
        columns = [
            "file_id",
            "outcome",
            "current_rows",
            "historical_rows",
            "adjustment_rows",
        ]
        expected.append(dict(zip(columns, [file["file_id"], outcome, *counts])))
    assert_same_rows(result_of(files.register_workbook_audit), expected)


def test_register_prepare(result_of, data_dir):
    assert_same_rows(result_of(files.register_prepare), plain.register_rows(data_dir))


def test_transfer_adjustment_load(result_of, data_dir):
    assert_same_rows(
        result_of(files.transfer_adjustment_load), plain.adjustment_rows(data_dir)
    )


def test_holdings_prepare(result_of, data_dir):
    assert_same_rows(
        result_of(files.holdings_prepare),
        plain.parse_holding_rows(plain.read_completed_responses(data_dir)),
    )


def test_holdings_current_snapshot(result_of, data_dir):
    assert_same_rows(
        result_of(files.holdings_current_snapshot),
        plain.read_current_holdings(data_dir),
    )


def test_holdings_trailer_audit(result_of, data_dir):
    columns = [
        "response_id",
        "portfolio_id",
        "snapshot_date",
        "security_name",
        "owner_id",
        "entity_id",
        "market_value",
    ]
    expected = [
        select_fields(row, columns)
        | {"is_holding": (row["owner_id"], row["entity_id"]) != (None, None)}
        for row in plain.parse_holding_rows(
            plain.read_completed_responses(data_dir), slice(-1, None)
        )
    ]
    assert_same_rows(result_of(files.holdings_trailer_audit), expected)


def test_holdings_job_outcomes(result_of, data_dir):
    responses_by_job, expected = defaultdict(list), []
    for response in sorted(
        read_table(data_dir, "holdings_responses"),
        key=lambda r: (r["attempt"], r["response_id"]),
    ):
        responses_by_job[response["job_id"]].append(response)
    for responses in responses_by_job.values():
        for poll_count, response in enumerate(responses[:30], 1):
            outcome, attributes = plain.classify_response(response)
            if outcome:
                break
        final_state = {
            "outcome": outcome or "unfinished",
            "polls": poll_count,
            "failure_status": attributes["status"] if outcome == "failed" else None,
            "children": (
                len(attributes["total"].get("children", []))
                if outcome == "completed"
                else None
            ),
        }
        expected.append(
            select_fields(response, ["job_id", "portfolio_id", "response_id"])
            | final_state
        )
    assert_same_rows(result_of(files.holdings_job_outcomes), expected)


def totals(rows):
    return {
        name: sum(row[name] or 0 for row in rows)
        for name in plain.HOLDING_AMOUNT_COLUMNS
    }


def test_stream_holdings_snapshots(result_of, data_dir):
    expected = []
    for response in plain.get_latest_responses(
        plain.read_completed_responses(data_dir)
    ):
        rows = plain.parse_holding_rows([response])
        keys = select_fields(response, ["portfolio_id", "response_id", "snapshot_date"])
        expected.append(keys | {"holdings": len(rows)} | totals(rows))
    assert_same_rows(result_of(streams.stream_holdings_snapshots), expected)


def test_holdings_snapshot_merge(result_of, data_dir):
    stored = [
        row
        for row in read_table(data_dir, "holding_snapshots")
        if row["snapshot_date"] == date(2025, 6, 30)
    ]
    positions = defaultdict(lambda: ([], []))
    expected = []
    for side, rows in enumerate([stored, plain.read_current_holdings(data_dir)]):
        for row in rows:
            positions[row["owner_id"], row["entity_id"]][side].append(row)
    for key, (old, new) in positions.items():
        if None not in key:
            matched_action = "unchanged" if totals(old) == totals(new) else "updated"
            action = matched_action if old and new else "carried" if old else "inserted"
            snapshot_date = max(row["snapshot_date"] for row in new or old)
            row = {
                "owner_id": key[0],
                "entity_id": key[1],
                "snapshot_date": snapshot_date,
                "action": action,
            }
            expected.append(row | totals(new or old))
    assert_same_rows(result_of(files.holdings_snapshot_merge), expected)


@pytest.fixture
def landed_as_stored(data_dir, tmp_path):
    """Return the sorted desk register rows and the path of a Parquet dataset built from the landed files."""
    register = sorted(
        plain.register_rows(data_dir),
        key=lambda row: (row["sheet"], row["file_id"], row["row_no"]),
    )
    return register, write_dataset(
        tmp_path,
        register_rows=register,
        ledger_entries=[
            select_fields(row, plain.LEDGER_COLUMNS)
            for row in reference_refreshed_ledger(data_dir)
        ],
        holding_snapshots=[
            row | {"snapshot_date": "2025-06-30"}
            for row in plain.read_current_holdings(data_dir)
        ],
        transfer_adjustments=plain.adjustment_rows(data_dir),
    )


def test_report_status_changes(result_of, data_dir, landed_as_stored):
    old, new = (
        {
            (row["top_owner"], row["instrument"]): row["status"]
            for row in run_sql(folder, report_sql.REPORT_OPEN_STATUS)
        }
        for folder in (data_dir, landed_as_stored[1])
    )
    common_owners = {top_owner for top_owner, _ in old} & {
        top_owner for top_owner, _ in new
    }
    expected = []
    for key in old.keys() | new.keys():
        before, after = old.get(key), new.get(key)
        if key[0] in common_owners and before != after:
            change = (
                "added"
                if before is None
                else {None: "removed", "Open": "opened", "Closed": "closed"}[after]
            )
            statuses = {"old_status": before, "new_status": after, "change": change}
            expected.append({"top_owner": key[0], "instrument": key[1]} | statuses)
    assert_same_rows(result_of(controls.report_status_changes), expected)
