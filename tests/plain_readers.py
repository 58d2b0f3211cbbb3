"""Pure-Python reference readers that parse the raw input files row by row and share no code with the package."""

import io
import json
import re
import zipfile
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom.minidom import parseString

from tests.tables import (
    ADJUSTMENT_HEADERS,
    LEDGER_HEADERS,
    REGISTER_HEADERS,
    SCHEMAS,
    read_table,
)

LEDGER_COLUMNS = SCHEMAS["ledger_entries"].names[2:]
REGISTER_SHEETS = ["Alternatives", "Historical", "CA,TI"]
HOLDING_AMOUNT_COLUMNS = ["market_value", "total_contributions", "capital_returned"]


def _parse_number(text):
    if isinstance(text, str) and re.fullmatch(
        r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text.strip(), re.ASCII
    ):
        return Decimal(text.strip())
    return None


def as_id(text):
    number = _parse_number(text)
    return (
        int(number)
        if number is not None and number == int(number) and -(2**63) <= number < 2**63
        else None
    )


def as_amount(text):
    number = _parse_number(text)
    in_range = number is not None and abs(number) < Decimal("9999999999999999.99995")
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None


def as_date(text):
    text = (text or "").strip()
    try:
        if _parse_number(text) is not None:
            parsed_date = date(1899, 12, 30) + timedelta(int(_parse_number(text)))
        elif match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text):
            parsed_date = date(int(match[3]), int(match[1]), int(match[2]))
        else:
            parsed_date = date.fromisoformat(text)
    except (ValueError, OverflowError):
        return None
    return parsed_date if parsed_date.year >= 1900 else None


def infer_column_type(header):
    if header.endswith("Entity ID"):
        return "id"
    if header in (
        "Value",
        "Return of Capital",
        "Original Commitment",
    ) or header.startswith("Capital"):
        return "amount"
    return "date" if header.endswith("Date") else "text"


def parse_cell(header, text):
    return {
        "id": as_id,
        "amount": as_amount,
        "date": as_date,
        "text": lambda value: value,
    }[infer_column_type(header)](text)


@cache
def sheets_of(content):
    """Parse a workbook into {sheet: {row: {column: text}}}, omitting null cells. Return None if it is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return parseString(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    part_paths, shared_strings, sheets = {}, [], {}
    for relationship in find_elements("_rels/workbook.xml.rels", "Relationship"):
        part_paths[relationship.getAttribute("Id")] = relationship.getAttribute(
            "Target"
        )
        if relationship.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                extract_text(item, "t")
                for item in find_elements(relationship.getAttribute("Target"), "si")
            ]
    cell_readers = {
        "s": lambda cell: shared_strings[int(extract_text(cell, "v"))],
        "inlineStr": lambda cell: extract_text(cell, "t"),
        "b": lambda cell: str(extract_text(cell, "v") == "1"),
        "e": lambda cell: "",
    }
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(part_paths[sheet.getAttribute("r:id")], "c"):
            text = cell_readers.get(
                cell.getAttribute("t"), lambda node: extract_text(node, "v")
            )(cell)
            address = cell.getAttribute("r")
            if text not in (
                "",
                "N/A",
                "n/a",
                "NA",
                "#N/A",
                "NULL",
                "null",
                "NaN",
                "nan",
                "None",
            ):
                rows.setdefault(int(address[1:]), {})[ord(address[0]) - 64] = text
    return sheets


def get_headers(rows):
    return set(rows.get(1, {}).values())


def get_records(rows):
    """Return {row number: {header: text}} for the rows below the header row."""
    columns = {
        header: column
        for column, header in sorted(rows.get(1, {}).items(), reverse=True)
    }
    return {
        n: {header: row.get(column) for header, column in columns.items()}
        for n, row in rows.items()
        if n > 1
    }


def read_first_sheet(content):
    return next(iter(sheets_of(content).values()))


def classify_export(content):
    if sheets_of(content) is None:
        return "unreadable"
    if not get_headers(read_first_sheet(content)) >= set(LEDGER_HEADERS):
        return "missing_header"
    return "usable" if get_records(read_first_sheet(content)) else "empty"


def read_export_rows(folder):
    return [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            "export_date": file["export_date"],
        }
        | {
            name: parse_cell(header, record[header])
            for name, header in zip(LEDGER_COLUMNS, LEDGER_HEADERS)
        }
        for file in read_table(folder, "ledger_exports")
        if classify_export(file["content"]) == "usable"
        for row_no, record in get_records(read_first_sheet(file["content"])).items()
    ]


def get_current_transactions(rows):
    """Deduplicate by txn_id, keeping the latest row by posted date (null counts as latest), then ingestion order."""

    def sort_key(row):
        ingestion_order = (
            "file_id" in row,
            row.get("file_id"),
            row.get("row_no"),
            row.get("src_order"),
        )
        return row["posted_date"] or date.max, ingestion_order

    return list({row["txn_id"]: row for row in sorted(rows, key=sort_key)}.values())


def classify_register(content):
    sheets = sheets_of(content)
    if sheets is None:
        return "unreadable"
    if not set(sheets) >= set(REGISTER_SHEETS):
        return "missing_sheet"
    headers = get_headers(sheets["Alternatives"]) | get_headers(sheets["Historical"])
    required_headers = {
        *REGISTER_HEADERS[:3],
        "Account",
        "Instrument",
        *REGISTER_HEADERS[9:13],
    }
    has_required = headers >= required_headers and headers & {
        "Last Trade Date",
        "First Trade Date",
    }
    return (
        "accepted"
        if has_required and get_headers(sheets["CA,TI"]) >= set(ADJUSTMENT_HEADERS)
        else "missing_header"
    )


def _read_accepted_workbooks(folder):
    for file in read_table(folder, "register_workbooks"):
        if classify_register(file["content"]) == "accepted":
            yield file["file_id"], sheets_of(file["content"])


def register_rows(folder):
    rows = []
    for file_id, sheets in _read_accepted_workbooks(folder):
        headers = get_headers(sheets["Alternatives"]) | get_headers(
            sheets["Historical"]
        )
        for sheet in REGISTER_SHEETS[:2]:
            for row_no, record in get_records(sheets[sheet]).items():
                defaults = dict.fromkeys(
                    ["Investment", "Received", "Advisor", "Top Level Owner ID"], ""
                )
                defaults["Legal Entity"] = record.get("Top Level Owner")
                defaults["Last Trade Date"] = record.get("First Trade Date")
                row = {"file_id": file_id, "sheet": sheet, "row_no": row_no}
                for name, header in zip(
                    SCHEMAS["register_rows"].names[1:], REGISTER_HEADERS
                ):
                    row[name] = parse_cell(
                        header, (record if header in headers else defaults).get(header)
                    )
                for name in ("account", "instrument", "investment", "received"):
                    row[name] = row[name] and row[name].strip()
                is_pending = (row["received"] or "").lower() == "false"
                rows.append(
                    row
                    | {"match_name": row["investment" if is_pending else "instrument"]}
                )
    return rows


def adjustment_rows(folder):
    column_names = SCHEMAS["transfer_adjustments"].names
    return [
        {"file_id": file_id, "row_no": row_no}
        | {
            name: parse_cell(header, record[header])
            for name, header in zip(column_names, ADJUSTMENT_HEADERS)
        }
        for file_id, sheets in _read_accepted_workbooks(folder)
        for row_no, record in get_records(sheets["CA,TI"]).items()
    ]


def classify_response(response):
    """Return the response's outcome and the attributes parsed from its body."""
    if response["http_status"] != 200:
        return "http_error", {}
    try:
        body = json.loads(response["body"] or "", parse_float=str, parse_int=str)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "bad_body", {}
    attributes = (body.get("data") or {}).get("attributes", {})
    if "meta" in body and "total" in attributes:
        return "completed", attributes
    failed = attributes.get("status") in (
        "Failed",
        "Canceled",
        "Timed Out",
        "Rejected",
        "Error Cancelled",
    )
    return "failed" if failed else None, attributes


def read_completed_responses(folder):
    return [
        response
        for response in read_table(folder, "holdings_responses")
        if classify_response(response)[0] == "completed"
    ]


def get_latest_responses(responses):
    sorted_responses = sorted(
        responses,
        key=lambda response: (response["snapshot_date"], response["response_id"]),
    )
    return list(
        {response["portfolio_id"]: response for response in sorted_responses}.values()
    )


def parse_holding_rows(responses, child_slice=slice(-1)):
    amount_keys = {
        "cost_value": "cost_basis",
        "market_value": "value",
        "inception_unfunded": "unfunded_commitment",
        "total_commitments": "total_commitments",
        "total_contributions": "fund_contributions",
        "capital_returned": "fund_distributions",
    }
    rows = []
    for response in responses:
        for child_no, child in enumerate(
            classify_response(response)[1]["total"].get("children", [])[child_slice]
        ):
            columns = child.get("columns", {})
            row = {
                name: response[name]
                for name in ("response_id", "portfolio_id", "snapshot_date")
            }
            row |= {"child_no": child_no, "security_name": child.get("name", "")}
            row |= {
                "owner_id": as_id(columns.get("direct_owner_id")),
                "entity_id": as_id(columns.get("node_id")),
            }
            row |= {
                "position_owner": columns.get("position", ""),
                "ownership_type": columns.get("ownership_type", ""),
            }
            rows.append(
                row
                | {
                    name: as_amount(columns.get(key, "0"))
                    for name, key in amount_keys.items()
                }
            )
    return rows


def read_current_holdings(folder):
    recent = [
        response
        for response in read_completed_responses(folder)
        if date(2025, 7, 3) <= response["snapshot_date"] <= date(2025, 7, 10)
    ]
    return parse_holding_rows(get_latest_responses(recent))
