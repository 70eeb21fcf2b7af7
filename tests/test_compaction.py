from __future__ import annotations

import pytest

from reeltide.cli import main
from reeltide.metrics.deltas import latest_view_deltas
from reeltide.plans.compaction import (
    compact,
    count_files_per_partition,
    fragmented_partitions,
)
from reeltide.plans.warehouse import Warehouse, document_layout
from reeltide.runtime.session import settings
from reeltide.sources.catalog import Database, Table
from reeltide.streaming.feed import read_file_stream
from reeltide.streaming.readings import ViewGains
from tests.support import (
    get_file_mtimes,
    get_final_plan,
    jan,
    collect_rows,
    stop_at_statement,
    make_document_row,
    table,
)

ONE_ROW_PER_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": 1}
FRAGMENTED_PARTITIONS = [
    ("", "2024-01-01"),
    ("youtube", "2024-01-01"),
    ("youtube", "2024-01-03"),
]


@pytest.fixture
def readings(spark, tmp_path) -> Table:
    """Return a snapshots table with partitions of 4, 5, 3 and 4 files, the first with an empty source."""
    source_days = (
        [("", 1)] * 4
        + [("youtube", 1)] * 5
        + [("youtube", 2)] * 3
        + [("youtube", 3)] * 4
    )
    rows = [
        (n, source, "a", jan(day, n), n**2, None, 0)
        for n, (source, day) in enumerate(source_days)
    ]
    snapshots = Warehouse(spark, tmp_path, tmp_path / "warehouse").snapshots
    with settings(spark, ONE_ROW_PER_FILE_CONF):
        snapshots.append(table(spark, "raw_metrics_snapshots", rows))
    return snapshots


def n_files(partitioned_table: Table) -> list[int]:
    return [
        file_count
        for _, file_count in collect_rows(
            count_files_per_partition(partitioned_table), "partition", "n_files"
        )
    ]


def test_compact_rewrites_only_fragmented_partitions_without_affecting_readers(
    spark, readings
):
    before_df = readings.read()
    rows = collect_rows(before_df)
    catalog_rows = collect_rows(spark.newSession().table(readings.name))
    unfragmented_files = {
        file for file in before_df.inputFiles() if "dt=2024-01-02" in file
    }
    assert n_files(readings) == [4, 5, 3, 4]
    assert compact(readings) == FRAGMENTED_PARTITIONS
    assert n_files(readings) == [1, 1, 3, 1] and unfragmented_files < set(
        readings.read().inputFiles()
    )
    assert collect_rows(readings.read()) == collect_rows(before_df) == rows
    assert collect_rows(spark.newSession().table(readings.name)) == catalog_rows
    assert compact(readings) == []


def test_fragmentation_check_applies_thresholds_without_reading_columns(
    spark, readings, tmp_path
):
    assert fragmented_partitions(readings, min_small_files=5) == [
        ("youtube", "2024-01-01")
    ]
    assert fragmented_partitions(readings, small_bytes=100) == []
    assert "ReadSchema: struct<>" in get_final_plan(count_files_per_partition(readings))
    with pytest.raises(ValueError, match="two files"):
        compact(readings, min_small_files=1)


def test_compact_skips_unwritten_empty_and_unpartitioned_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.mart.replace(spark.range(9, numPartitions=9))
    assert (
        compact(warehouse.features)
        == compact(warehouse.snapshots)
        == compact(warehouse.mart)
        == []
    )


def test_interrupted_compaction_resumes_without_data_loss(readings, monkeypatch):
    rows = collect_rows(readings.read())
    with stop_at_statement(monkeypatch, "SET LOCATION", after=1):
        compact(readings, partitions_per_step=2)
    assert collect_rows(readings.read()) == rows
    assert compact(readings, partitions_per_step=1) == FRAGMENTED_PARTITIONS[1:]
    assert collect_rows(readings.read()) == rows


def test_compact_preserves_buckets_and_does_not_count_them_as_fragmentation(
    spark, tmp_path
):
    videos_df = table(
        spark, "raw_content", [make_document_row(n, f"v{n}") for n in range(40)]
    )
    with settings(spark, ONE_ROW_PER_FILE_CONF):
        documents = Database(spark, tmp_path).table(
            "documents", document_layout(5), videos_df
        )
    assert compact(documents) == [("youtube", "2024-01-30")]
    assert collect_rows(
        count_files_per_partition(documents), "n_files", "n_buckets"
    ) == [(5, 5)]
    assert compact(documents) == [] and collect_rows(documents.read()) == collect_rows(
        videos_df
    )


def test_stream_resumes_after_compaction(spark, readings, tmp_path):
    job = ViewGains(spark, tmp_path / "job", readings)
    input_dir = str(tmp_path / "arrivals")
    for snapshot_id, hour in [(100, 20), (101, 40)]:
        snapshot_df = table(
            spark,
            "raw_metrics_snapshots",
            [(snapshot_id, "youtube", "a", jan(3, hour), hour**2, 0, 0)],
        )
        snapshot_df.coalesce(1).write.mode("append").parquet(input_dir)
        deltas_df = job.catch_up(
            read_file_stream(spark, input_dir, "raw_metrics_snapshots")
        )
        compact(readings)
    assert (
        collect_rows(deltas_df) == collect_rows(latest_view_deltas(readings.read()))
        and readings.read().count() == 18
    )


def test_compact_command_dry_run_does_not_modify_files(readings, tmp_path, capsys):
    command = [
        "compact",
        "--data",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    mtimes_before = get_file_mtimes(tmp_path / "warehouse/raw/readings")
    assert main([*command, "--dry-run"]) == 0
    assert f"{readings.name}: 3 partitions to compact" in capsys.readouterr().out
    assert get_file_mtimes(tmp_path / "warehouse/raw/readings") == mtimes_before
    assert main([*command, "--min-small-files", "2"]) == 0
    assert n_files(readings) == [1, 1, 1, 1]
