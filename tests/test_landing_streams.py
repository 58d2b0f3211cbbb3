"""Tests for the workbook and holdings streams: raw file ingestion and the data that batches and readers access."""

import os
import re
from pathlib import Path

import pytest

from fundtally.errors import CorruptTableError
from fundtally.queries import streams
from fundtally.schemas import ENTRY_COLUMNS
from fundtally.streaming.holdings import read_streamed_holdings
from tests.tables import (
    LEDGER_HEADERS,
    make_result_body,
    read_stored_rows,
    values,
    make_workbook,
    write_dataset,
)


def land_file(folder, name, content, mtime_offset=0):
    file = Path(folder, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(file, (1_750_000_000 + mtime_offset,) * 2)


def make_ledger_export(**amounts):
    rows = [
        [txn_id, "2025-07-01", "2025-07-01", 1, 10, "Buy", value, None]
        for txn_id, value in amounts.items()
    ]
    return make_workbook({"Ledger": [LEDGER_HEADERS, *rows]})


def make_snapshot_body(*amounts):
    return make_result_body(
        *[
            {"direct_owner_id": 1, "node_id": n, "value": value}
            for n, value in enumerate(amounts)
        ]
    )


def test_streams_raw_response_files(spark, tmp_path):
    responses_dir = tmp_path / "holdings_responses"
    output = str(tmp_path / "output")
    responses_dir.mkdir()
    assert streams.stream_holdings_snapshots(spark, str(tmp_path), output).isEmpty()

    land_file(
        responses_dir, "snapshot_date=2025-07-02/east.json", make_snapshot_body(1, 2)
    )
    land_file(
        responses_dir, "snapshot_date=2025-07-02/west.json", make_snapshot_body(4)
    )
    # Synthetic bad inputs: a truncated response and a file outside the date partitions.
    land_file(
        responses_dir, "snapshot_date=2025-07-03/west.json", make_snapshot_body(8)[:-5]
    )
    land_file(responses_dir, "east.json", make_snapshot_body(16))
    streams.stream_holdings_snapshots(spark, str(tmp_path), output)
    land_file(
        responses_dir, "snapshot_date=2025-07-03/east.json", make_snapshot_body(32)
    )
    land_file(
        responses_dir, "snapshot_date=2025-07-01/west.json", make_snapshot_body(64)
    )

    totals = streams.stream_holdings_snapshots(spark, str(tmp_path), output)
    assert values(totals, "market_value", "holdings") == [(4, 1), (32, 1)]
    assert values(read_streamed_holdings(spark, output), "market_value") == [
        (4,),
        (32,),
    ]
    assert sorted(
        row["outcome"] for row in read_stored_rows(f"{output}/quarantine")
    ) == ["bad_body", "misplaced"]


def test_incompatible_snapshot_layout_raises_instead_of_reading_as_empty(
    spark, tmp_path
):
    (tmp_path / "table").mkdir()
    with pytest.raises(CorruptTableError, match="another layout"):
        read_streamed_holdings(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query", [streams.stream_ledger_exports, streams.stream_holdings_snapshots]
)
def test_empty_batch_writes_no_rows(spark, tmp_path, query):
    assert query(
        spark, write_dataset(tmp_path / "book"), str(tmp_path / "output")
    ).isEmpty()
