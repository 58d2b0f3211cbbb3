"""Test atomic writes, corruption detection and shuffle-free reads for stored tables."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundtally.errors import ConcurrentRunError, CorruptTableError
from fundtally.files import Files
from fundtally.plans.activity_store import ActivityStore
from fundtally.schemas import LONG, schema_of
from fundtally.sinks.editions import VersionedOutput
from fundtally.sinks.superseded import find_superseded_folders
from fundtally.sinks.tables import (
    BatchTable,
    BucketedTable,
    read_current_table,
    read_table,
    replace_table,
)
from fundtally.sources.book import InputTables
from tests.tables import values

ID_SCHEMA = schema_of(id=LONG)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "the owner's table")


@pytest.fixture(params=["plain", "bucketed"])
def table(request, spark, root):
    return (
        BatchTable(spark, root, ID_SCHEMA)
        if request.param == "plain"
        else BucketedTable(spark, root, ID_SCHEMA, ["id"])
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def find_shuffled_scans(plan):
    """Return the FileScan lines that have an Exchange ancestor in the physical plan."""
    scans, exchange_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        exchange_depths = [d for d in exchange_depths if d < depth] + [depth] * (
            "Exchange" in line
        )
        if exchange_depths and "FileScan" in line:
            scans.append(line)
    return scans


def test_missing_table_reads_as_empty_with_schema(spark, table, root):
    assert not table.exists()
    assert (ids(table.read()), table.read().columns) == ([], ["id", "batch"])
    assert (
        read_current_table(spark, root, ID_SCHEMA).isEmpty() and not Path(root).exists()
    )


def test_appends_accumulate_and_readers_keep_their_snapshot(spark, table, root):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    assert values(table.read(), "id", "batch") == [(0, 0), (1, 0), (2, 1)]
    assert (ids(read_table(spark, root)), ids(snapshot_df)) == ([0, 1, 2], [0, 1])
    assert not find_superseded_folders(spark, root)


def test_append_is_idempotent_per_batch_id(spark, table):
    assert [
        table.append(spark.range(batch, batch + 1), batch) for batch in (4, 4, 7, 4)
    ] == [True, False, True, False]
    assert values(table.read(), "id", "batch") == [(4, 4), (7, 7)]


def test_append_does_not_reread_earlier_commit_markers(spark, table, monkeypatch):
    for batch in range(3):
        table.append(spark.range(batch, batch + 1))
    table.read()
    original_claimed = Files.claimed
    checked_markers = []
    monkeypatch.setattr(
        Files,
        "claimed",
        lambda fs, marker: checked_markers.append(marker)
        or original_claimed(fs, marker),
    )
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]
    assert {Path(marker).parent.name for marker in checked_markers} == {
        "batch=0000000003"
    }


def test_long_lived_reader_sees_new_commits_and_survives_catalog_reset(
    spark, root, stopped_before_sealing, in_a_new_process
):
    reader, writer = (BucketedTable(spark, root, ID_SCHEMA, ["id"]) for _ in range(2))
    writer.append(spark.range(1))
    with stopped_before_sealing("batch="):
        writer.append(spark.range(7, 8))
    assert ids(reader.read()) == [0]
    writer.append(spark.range(1, 2))
    assert ids(reader.read()) == [0, 1]
    in_a_new_process()
    assert ids(reader.read()) == [0, 1]


def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, table, root, stopped_before_sealing
):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(9).select(F.floor(1 / (F.col("id") - 8)).alias("id")))
    with stopped_before_sealing("batch="):
        table.append(spark.range(5))
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]
    assert len(find_superseded_folders(spark, root)) == 1


def test_reading_corrupt_table_raises(spark, table, tmp_path):
    table.append(spark.range(100))
    next(tmp_path.rglob("part-*.parquet")).write_bytes(b"cut")
    with pytest.raises(CorruptTableError):
        table.read()


def test_bucketing_survives_restart_with_different_settings(
    spark, root, settings, in_a_new_process, final_plan
):
    for num_partitions in ("3", "7"):
        in_a_new_process()
        settings({"spark.sql.shuffle.partitions": num_partitions})
        table = BucketedTable(spark, root, ID_SCHEMA, ["id"])
        table.append(spark.range(100))
    assert len(list(Path(root).rglob("part-*.parquet"))) == 2 * 3
    counts_df = table.read().groupBy("id").count()
    assert (
        "Exchange" not in final_plan(counts_df)
        and values(counts_df, "count") == [(2,)] * 100
    )
    matched_df = table.matching(spark.range(98, 105))
    assert not find_shuffled_scans(final_plan(matched_df)) and ids(matched_df) == [
        98,
        98,
        99,
        99,
    ]


def test_incremental_summary_shuffles_only_new_batch(
    spark, odd_dir, root, final_plan, settings
):
    deliveries_df = InputTables(spark, odd_dir).deliveries
    store = ActivityStore(spark, root)
    store.apply(deliveries_df.filter("src_order < 880"), 0)
    settings({"spark.sql.shuffle.partitions": "9"})
    store.apply(deliveries_df.filter("src_order >= 880"), 1)
    for step_df in (store._movements(1), store._effects(1), store.summary()):
        plan = final_plan(step_df)
        assert "Bucketed: true" in plan and "Broadcast" not in plan
        assert all(
            "L = 1)" in scan.partition("PartitionFilters")[2]
            for scan in find_shuffled_scans(plan)
        )


def test_replace_table_can_read_from_target_and_retains_previous_version(spark, root):
    snapshots = [replace_table(spark.range(3), root)]
    for min_id in (1, 2):
        snapshots.append(
            replace_table(
                read_current_table(spark, root, ID_SCHEMA).filter(f"id >= {min_id}"),
                root,
            )
        )
    assert (ids(snapshots[1]), ids(snapshots[2]), ids(read_table(spark, root))) == (
        [1, 2],
        [2],
        [2],
    )
    assert len(list(Path(root).iterdir())) == 2


def test_previous_run_output_is_listed_as_superseded_but_not_deleted(
    spark, root, in_a_new_process
):
    replace_table(spark.range(1), root)
    (previous_dir,) = map(str, Path(root).iterdir())
    written_paths = set(Path(previous_dir).rglob("*"))
    in_a_new_process()
    for size in (2, 3):
        replace_table(spark.range(size), root)
    assert not any(
        Files(spark, root).remove_own(str(path))
        for path in (root, previous_dir, *written_paths)
    )
    assert set(
        Path(previous_dir).rglob("*")
    ) == written_paths and previous_dir in find_superseded_folders(spark, root)


def test_first_commit_wins_for_concurrent_runs(spark, root):
    output = VersionedOutput(spark, root, "day")
    with pytest.raises(ConcurrentRunError), output.publishing(
        "2025-06-30"
    ), output.publishing("2025-06-30") as first_commit_dir:
        spark.range(1).write.parquet(first_commit_dir)
    assert output.current_folder() == first_commit_dir


def test_replace_table_rejects_directory_with_unrecognized_files(spark, tmp_path):
    Path(tmp_path, "notes.txt").write_text("kept by somebody else")
    with pytest.raises(CorruptTableError, match="notes.txt"):
        replace_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
