"""Tests for warehouse tables as queried from a plain Spark session without this library."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col
from reeltide.plans import sql as statements
from reeltide.plans.backfill import backfill_channels
from reeltide.plans.documents import filter_new_documents
from reeltide.plans.provision import DAILY_VOLUMES, provision, reload_day
from reeltide.plans.refresh import check_warehouse, rebuild_mart, warehouse_relations
from reeltide.plans.warehouse import Warehouse
from reeltide.quality.declared import standard_suite
from reeltide.runtime.session import settings
from reeltide.runtime.sizing import BUCKETS_SETTING, choose_bucket_count
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    jan,
    collect_rows,
    stop_at_statement,
    make_document_row,
    table,
)


@pytest.fixture(scope="module")
def loaded(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir)


def test_source_and_date_filters_prune_partitions(spark, loaded):
    for warehouse_table in (loaded.documents, loaded.snapshots):
        source, day = warehouse_table.partitions_of(warehouse_table.read())[-1]
        partition_df = spark.newSession().sql(
            f"SELECT * FROM {warehouse_table.name} WHERE source = '{source}' AND dt = '{day}'"
        )
        assert re.search(
            rf"PartitionFilters: \[[^]]*source#\d+ = youtube[^]]*dt#\d+ = {day}",
            get_final_plan(partition_df),
        )
        files = collect_rows(partition_df, "_metadata.file_path")
        assert files and all(f"/source=youtube/dt={day}/" in file for (file,) in files)


def test_filter_new_documents_does_not_shuffle_bucketed_table(
    spark, tmp_path, as_if_huge
):
    with settings(spark, {BUCKETS_SETTING: 4}):
        Warehouse(spark, tmp_path, tmp_path).documents.append(
            table(spark, "raw_content", [make_document_row(99, "v99")])
        )
    documents = Warehouse(spark, tmp_path, tmp_path).documents
    videos = [make_document_row(n, f"v{n}", jan(1 + n % 2)) for n in range(40)]
    documents.append(table(spark, "raw_content", videos[:30]))
    documents.replace_partitions(documents.read(col("dt") == date(2024, 1, 1)))

    new_df = filter_new_documents(
        table(spark, "raw_content", [*videos, (0, "forum", "v1", jan(1), "")]),
        documents.read(),
    )
    assert set(collect_rows(new_df, "source", "external_id")) == {
        ("forum", "v1"),
        *(video[1:3] for video in videos[30:]),
    }
    plan = get_final_plan(new_df)
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 4 out of 4" in plan


def test_payload_reads_do_not_use_bucketed_scans(
    spark, tmp_path, as_if_huge, monkeypatch, capsys
):
    warehouse = Warehouse(spark, tmp_path)
    suite = standard_suite()
    videos = [
        make_document_row(n, f"v{n}", jan(1 + n % 4), snippet={"channelId": "c"})
        for n in range(8)
    ]
    warehouse.documents.append(table(spark, "raw_content", videos))
    lookups_df = table(
        spark,
        "channel_resources",
        [{"lookup_id": 1, "channel_id": "c", "fetched_at": jan(1)}],
    )
    original_write = type(lookups_df).write

    def explain_and_write(df):
        df.select("*").explain("formatted")
        return original_write.fget(df)

    monkeypatch.setattr(type(lookups_df), "write", property(explain_and_write))
    assert (
        backfill_channels(warehouse.documents, lookups_df).rows_updated
        == rebuild_mart(warehouse, jan(31))
        == 8
    )
    check_warehouse(
        warehouse,
        suite,
        warehouse_relations(warehouse, suite, warehouse.mart.read(), jan(31)),
        jan(31),
    )
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if re.search(r"ReadSchema: .*payload", node)
    ]
    assert scans and not any("Bucketed: true" in scan for scan in scans)


def test_one_gigabyte_input_gets_enough_buckets_for_join_parallelism(spark):
    assert choose_bucket_count(spark.range(1 << 27)) >= 16


def test_reload_day_overwrites_all_sources_for_that_day_only(spark, tmp_path):
    source_hours = [
        ("youtube", -0.01),
        ("youtube", 0),
        ("forum", 0),
        ("youtube", -24),
        ("youtube", 23.9),
        ("forum", 24),
    ]
    readings = [
        (n, source, "a", jan(2, hour), n, 0, 0)
        for n, (source, hour) in enumerate(source_hours)
    ]
    old_rows, new_rows = readings[:3], readings[3:]
    snapshots = Warehouse(spark, tmp_path).snapshots
    snapshots.append(table(spark, "raw_metrics_snapshots", old_rows))
    reload_day(
        snapshots, table(spark, "raw_metrics_snapshots", new_rows), date(2024, 1, 2)
    )
    assert collect_rows(snapshots.read()) == [old_rows[0], new_rows[1]]


def test_interrupted_provision_leaves_tables_readable_and_reruns_are_idempotent(
    spark, awkward_data, monkeypatch
):
    warehouse = Warehouse(spark, awkward_data)
    n_videos = warehouse.input("raw_content").filter("source = 'youtube'").count()
    with stop_at_statement(monkeypatch, "SET LOCATION", after=2):
        provision(warehouse, jan(31))
    new_session = spark.newSession()
    assert new_session.table(warehouse.mart.name).count() == n_videos
    assert set(collect_rows(warehouse.input("raw_content"), "id")) < set(
        collect_rows(new_session.table(warehouse.documents.name), "id")
    )
    for _ in range(2):
        table_names = provision(Warehouse(spark, awkward_data, warehouse.root), jan(31))
        volumes_df = spark.newSession().sql(DAILY_VOLUMES.format(**table_names))
        assert_matches_sql(volumes_df, statements.CATALOG_WAREHOUSE, awkward_data)
