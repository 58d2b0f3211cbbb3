"""Round-trip tests for the CSV and workbook report outputs."""

import csv
import io
import zipfile
from xml.etree.ElementTree import fromstring

import pandas as pd
import pytest
from fundtally.sinks import xlsx
from fundtally.sources.xlsx import read_sheets

STATUSES = ("Open", "Closed")


def test_writes_sheet_requiring_zip64(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5_000)
    buffer = io.BytesIO()
    xlsx.write_workbook(
        buffer, {"Open": ["Name"]}, [("Open", [("a long name",)] * 1_000)], (), {}
    )
    assert [len(list(rows)) for _, rows in read_sheets(buffer.getvalue())] == [1_001]


def test_preserves_text_and_writes_amounts_as_formatted_numbers():
    texts = [
        "<a & b>",
        " padded\t",
        "return\rfeed\n",
        "bell\x07",
        "_x0041_",
        "=1+1",
        "𝒵",
        "Late",
    ]
    buffer = io.BytesIO()
    headers = {"Open": ["Reason", "Amount"], "Closed": ["Amount"]}
    rows = [(text, "-1.5000") for text in texts]
    xlsx.write_workbook(
        buffer, headers, [("Open", rows)], {"Amount"}, {("Reason", "Late"): "FFE6CC"}
    )

    actual = {
        name: [cells for _, cells in sheet_rows]
        for name, sheet_rows in read_sheets(buffer.getvalue())
    }
    assert actual == {
        "Open": [headers["Open"], *map(list, rows)],
        "Closed": [headers["Closed"]],
    }
    archive = zipfile.ZipFile(buffer)
    parts = {name: fromstring(archive.read(name)) for name in archive.namelist()}
    styles = parts["xl/styles.xml"]
    reason, amount = parts["xl/worksheets/sheet1.xml"].find("{*}sheetData")[-1]
    reason_style, amount_style = (
        styles.find("{*}cellXfs")[int(cell.get("s"))] for cell in (reason, amount)
    )
    assert amount.get("t") is None and amount_style.get("numFmtId") == styles.find(
        ".//{*}numFmt"
    ).get("numFmtId")
    assert (
        styles.find("{*}fills")[int(reason_style.get("fillId"))]
        .find(".//{*}fgColor")
        .get("rgb")
        == "FFFFE6CC"
    )
