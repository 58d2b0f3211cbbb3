"""Helpers for building test tables and workbooks and comparing query results."""

import io
import json
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundtally import schemas

SCHEMAS = {
    "ledger_entries": schemas.LEDGER_SCHEMA,
    "register_rows": schemas.REGISTER_SCHEMA,
    "holding_snapshots": schemas.HOLDINGS_SCHEMA,
    "transfer_adjustments": schemas.ADJUSTMENTS_SCHEMA,
    "ledger_exports": schemas.LEDGER_EXPORTS_SCHEMA,
    "register_workbooks": schemas.REGISTER_WORKBOOKS_SCHEMA,
    "holdings_responses": schemas.RESPONSES_SCHEMA,
}
LEDGER_HEADERS = [
    "ID",
    "Posted Date",
    "Trade Date",
    "Direct Owner Entity ID",
    "Entity ID",
    "Type",
    "Value",
    "Return of Capital",
]
REGISTER_HEADERS = [
    "Direct Owner Entity ID",
    "Entity ID",
    "Top Level Owner",
    "Top Level Owner ID",
    "Legal Entity",
    "Advisor",
    "Account",
    "Instrument",
    "Investment",
    "Transaction Type",
    "Original Commitment",
    "Instruction Date",
    "Documentation Approval Date",
    "Last Trade Date",
    "Initial Trade Executed",
    "Received",
    "Fully Funded?",
    "Completed?",
]
ADJUSTMENT_HEADERS = [
    "Direct Owner Entity ID",
    "Entity ID",
    "Capital Calls prior to Transfer In",
    "Capital Returned prior to Transfer IN",
]
_NON_NULL_DEFAULTS = {
    "export_date": "2025-06-30",
    "snapshot_date": "2025-06-30",
    "file_name": "landed.xlsx",
    "attempt": 1,
    "portfolio_id": 1,
    "polled_at": datetime(2025, 7, 10, tzinfo=UTC),
    "http_status": 200,
}


def _coerce_value(value, data_type):
    if value is not None and data_type == schemas.MONEY:
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if data_type == schemas.DATE and isinstance(value, str)
        else value
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from partial row dicts. Source order and file/response/job IDs default to the row number."""
    records = []
    for row_no, row in enumerate(rows, 1):
        row = {
            **_NON_NULL_DEFAULTS,
            **dict.fromkeys(("src_order", "file_id", "response_id", "job_id"), row_no),
            **row,
        }
        records.append(
            {
                field.name: _coerce_value(row.get(field.name), field.dataType)
                for field in SCHEMAS[table_name]
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_dataset(folder, **tables):
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_stored_rows(root):
    """Read the rows of all Parquet part files under `root`, bypassing fundtally's own readers."""
    files = sorted(Path(root).rglob("part-*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def drop_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(commits_dir, name).unlink(missing_ok=True)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def select_fields(row, names):
    return {name: row[name] for name in names}


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def values(df, *columns):
    """Collect the given columns as a list of tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, ignoring order but counting duplicates."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (name, f"{value:.10g}" if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {sorted(extra, key=str)[:3]}\nmissing: {sorted(missing, key=str)[:3]}"


class RawCell(str):
    """Raw XML for a cell's attributes and content."""


def make_workbook(sheets, shared=False, dates_1904=False):
    """Build XLSX bytes from a mapping of sheet name to rows. Worksheet parts are numbered in reverse tab order."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f' t="b"><v>{int(value)}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        return (
            f' t="s"><v>{len(strings) - 1}</v>'
            if shared
            else f' t="inlineStr"><is>{strings[-1]}</is>'
        )

    def render_row(row_no, cells):
        xml = "".join(
            f'<c r="{chr(65 + i)}{row_no}"{render_cell(v)}</c>'
            for i, v in enumerate(cells)
            if v is not None
        )
        return f'<row r="{row_no}">{xml}</row>' if cells else ""

    def render_relationships(targets):
        xml = "".join(
            f'<Relationship Id="{rid}" Type="{rels_ns}/{kind}" Target="{uri}"/>'
            for rid, kind, uri in targets
        )
        return f'<Relationships xmlns="{package_ns}">{xml}</Relationships>'

    parts = {}
    tabs = ""
    targets = [("strings", "sharedStrings", "/xl/strings.xml")] if shared else []
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_no, cells) for row_no, cells in enumerate(rows, 1)
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        tabs += f'<sheet name="{name}" sheetId="{index + 1}" r:id="tab{index}"/>'
        targets.append((f"tab{index}", "worksheet", part))
    parts["xl/strings.xml"] = (
        f'<sst xmlns="{main_ns}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>'
    )
    props = f'<workbookPr date1904="{int(dates_1904)}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">{props}<sheets>{tabs}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(targets)
    parts["_rels/.rels"] = render_relationships(
        [("book", "officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def make_result_body(*children):
    """Build a holdings JSON response body with one child per `columns` object, followed by a trailer record."""
    nodes = [{"name": "Fund", "columns": columns} for columns in children] + [
        {"name": "Total"}
    ]
    return json.dumps(
        {"meta": {}, "data": {"attributes": {"total": {"children": nodes}}}}
    )
