from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException

from reeltide.gates.rules import load_rules
from reeltide.mart.sql import mart
from reeltide.metrics.deltas import latest_view_deltas
from reeltide.plans.documents import insert_landed
from reeltide.plans.warehouse import Warehouse
from reeltide.sources.dataset import load
from reeltide.streaming import queries
from reeltide.streaming import sql as statements
from reeltide.streaming.feed import read_file_stream, replay_table
from reeltide.streaming.intake import NewDocuments, RelevantVideos
from reeltide.streaming.readings import HourlyActivity, LatestMetrics, ViewGains
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    jan,
    collect_rows,
    collect_sql_rows,
    parametrize_with_sql,
    stop,
    make_document_row,
    table,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    assert_matches_sql(
        query(spark, str(data_root / "sf0.01")), sql, data_root / "sf0.01"
    )


def assert_one_copy_of_each_new_document(result_df, data_dir) -> None:
    candidates = collect_sql_rows(statements.UNSTORED_LANDED_COPIES, data_dir)
    actual = collect_rows(result_df)
    assert (
        [row[:2] for row in actual]
        == sorted({candidate[:2] for candidate in candidates})
        != []
    )
    assert set(actual) <= set(candidates)


def test_each_new_document_is_stored_once(spark, data_root):
    sample_dir = data_root / "sf0.01"
    assert_one_copy_of_each_new_document(
        queries.stream_ingest_new_documents(spark, sample_dir), sample_dir
    )


def test_replay_streams_all_rows_in_multiple_batches(spark, awkward_data, tmp_path):
    batch_sizes = []
    writer = replay_table(
        spark, awkward_data, "raw_metrics_snapshots"
    ).writeStream.trigger(availableNow=True)
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_writer.option(
        "checkpointLocation", str(tmp_path)
    ).start().awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes) == load(spark, awkward_data, "raw_metrics_snapshots").count()
    )


class TestResuming:
    @pytest.fixture
    def run_with_a_stop(self, spark, awkward_data, tmp_path):
        """Fail a job after it writes its second batch but before the checkpoint commit, then restart it."""

        def run(job_class, schema_name, *job_args):
            stream = replay_table(spark, awkward_data, schema_name)
            failing_job = job_class(spark, tmp_path, *job_args)

            def handle_and_stop(batch_df, batch_id):
                job_class.handle(failing_job, batch_df, batch_id)
                if batch_id == 1:
                    stop()

            failing_job.handle = handle_and_stop
            with pytest.raises(StreamingQueryException, match="Stopped"):
                failing_job.catch_up(stream)
            return job_class(spark, tmp_path, *job_args).catch_up(stream)

        return run

    @pytest.mark.parametrize(
        ("job_class", "sql"),
        [
            (LatestMetrics, statements.STREAM_LATEST_METRICS),
            (HourlyActivity, statements.STREAM_HOURLY_ACTIVITY),
        ],
        ids=["latest metrics", "hourly activity"],
    )
    def test_aggregates_count_retried_batch_once(
        self, run_with_a_stop, awkward_data, job_class, sql
    ):
        assert_matches_sql(
            run_with_a_stop(job_class, "raw_metrics_snapshots"), sql, awkward_data
        )

    def test_view_gains_store_every_reading_once(
        self, spark, run_with_a_stop, awkward_data, tmp_path
    ):
        snapshots = Warehouse(spark, tmp_path).snapshots
        gains_df = run_with_a_stop(ViewGains, "raw_metrics_snapshots", snapshots)
        assert_matches_sql(gains_df, statements.STREAM_VIEW_DELTAS, awkward_data)
        assert collect_rows(snapshots.read()) == collect_rows(
            load(spark, awkward_data, "raw_metrics_snapshots")
        )

    def test_relevant_videos(self, spark, run_with_a_stop, awkward_data):
        job_args = (
            load_rules(spark, awkward_data),
            load(spark, awkward_data, "channel_resources"),
        )
        relevant_df = run_with_a_stop(RelevantVideos, "video_resources", *job_args)
        columns = [
            "fetch_id",
            "video_id",
            "detected_language",
            "category_name",
            "detected_topics",
            "subscriber_count",
        ]
        assert_matches_sql(
            relevant_df.select(*columns), statements.STREAM_GATE_VIDEOS, awkward_data
        )

    def test_new_documents(self, spark, run_with_a_stop, awkward_data):
        documents = Warehouse(spark, awkward_data).documents
        n_stored = documents.read().count()
        inserted_df = run_with_a_stop(NewDocuments, "lake_objects", documents)
        assert_one_copy_of_each_new_document(inserted_df, awkward_data)
        assert (
            len(set(collect_rows(documents.read(), "id")))
            == documents.read().count()
            == n_stored + inserted_df.count()
        )
        assert insert_landed(documents, load(spark, awkward_data, "lake_objects")) == 0


def test_view_gains_include_late_readings_after_each_batch(spark, tmp_path):
    hours_per_batch = [[100, 130, 150, 160], [190], [10, 165, 141], [900], [876, 3]]
    input_dir = str(tmp_path / "arrivals")
    job = ViewGains(spark, tmp_path / "job", Warehouse(spark, tmp_path).snapshots)
    for hours in hours_per_batch:
        rows = [(hour, "youtube", "a", jan(1, hour), hour**2, 0, 0) for hour in hours]
        table(spark, "raw_metrics_snapshots", rows).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        gains_df = job.catch_up(
            read_file_stream(spark, input_dir, "raw_metrics_snapshots")
        )
        assert collect_rows(gains_df) == collect_rows(
            latest_view_deltas(spark.read.parquet(input_dir))
        )
    assert collect_rows(gains_df, "delta_views_24h", "delta_views_48h") == [
        (900**2 - 876**2, 900**2 - 190**2)
    ]


def test_view_gains_find_baseline_in_old_partitions_after_inactivity(spark, tmp_path):
    active_ids = [f"busy{n}" for n in range(60)]
    first_batch = [
        *((video_id, 600) for video_id in active_ids),
        *(("silent", hour) for hour in (10, 40, 55, 60)),
    ]
    second_batch = [*((video_id, 601) for video_id in active_ids), ("silent", 80)]
    input_dir = str(tmp_path / "arrivals")
    job = ViewGains(spark, tmp_path / "job", Warehouse(spark, tmp_path).snapshots)
    for batch in (first_batch, second_batch):
        rows = [
            (1000 * hour + n, "youtube", video_id, jan(1, hour), hour, 0, 0)
            for n, (video_id, hour) in enumerate(batch)
        ]
        table(spark, "raw_metrics_snapshots", rows).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        gains_df = job.catch_up(
            read_file_stream(spark, input_dir, "raw_metrics_snapshots")
        )
    assert collect_rows(gains_df.filter("external_id = 'silent'")) == [
        ("silent", jan(1, 80), 80, 80 - 55, 80 - 10)
    ]
    plan = get_final_plan(job.readings_since(jan(25).date()))
    assert re.search(r"PartitionFilters: \[[^]]*dt#\d+ >= 2024-01-25", plan)


def test_jobs_see_external_writes_between_batches(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    gains_job = ViewGains(spark, tmp_path / "gains", warehouse.snapshots)
    ingest_job = NewDocuments(spark, tmp_path / "intake", warehouse.documents)

    def append_and_run(job, schema_name, row):
        table(spark, schema_name, [row]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / schema_name)
        )
        return job.catch_up(
            read_file_stream(spark, tmp_path / schema_name, schema_name)
        )

    def make_snapshot(day: int) -> tuple:
        return day, "youtube", "a", jan(day), day**2, 0, 0

    def make_lake_object(video_id: str) -> tuple:
        return (
            f"raw/youtube/dt=2024-01-01/{video_id}.json",
            jan(1),
            f'{{"id": "{video_id}"}}',
        )

    append_and_run(gains_job, "raw_metrics_snapshots", make_snapshot(1))
    warehouse.snapshots.append(
        table(spark, "raw_metrics_snapshots", [make_snapshot(9)])
    )
    assert collect_rows(
        append_and_run(gains_job, "raw_metrics_snapshots", make_snapshot(8))
    ) == [("a", jan(9), 81, 81 - 64, 81 - 1)]
    append_and_run(ingest_job, "lake_objects", make_lake_object("a"))
    warehouse.documents.append(
        table(spark, "raw_content", [make_document_row(70, "b")])
    )
    append_and_run(ingest_job, "lake_objects", make_lake_object("b"))
    append_and_run(ingest_job, "lake_objects", make_lake_object("c"))
    assert collect_rows(warehouse.documents.read(), "id", "external_id") == [
        (1, "a"),
        (70, "b"),
        (71, "c"),
    ]


def test_mart_includes_streamed_documents_and_readings(spark, awkward_data, tmp_path):
    result_df = queries.stream_into_warehouse(spark, awkward_data)
    inserted_keys = collect_rows(result_df.filter("is_new"), "video_id", "fetched_at")
    candidates_sql = f"""
        SELECT 0, source, external_id, last_modified, body
        FROM ({statements.UNSTORED_LANDED_COPIES}) JOIN lake_objects USING (object_key, last_modified)
        WHERE source = 'youtube'"""
    candidates = collect_sql_rows(candidates_sql, awkward_data)
    assert (
        [video_id for video_id, _ in inserted_keys]
        == sorted({row[2] for row in candidates})
        != []
    )

    streamed_rows = [row for row in candidates if row[2:4] in inserted_keys]
    write_table(
        tmp_path,
        "raw_content",
        collect_sql_rows("FROM raw_content", awkward_data) + streamed_rows,
    )
    write_table(
        tmp_path,
        "raw_metrics_snapshots",
        collect_sql_rows("FROM raw_metrics_snapshots", awkward_data),
    )
    expected_sql = f"""
        SELECT video_id, title, views_per_hour, vph_pct_in_category, is_trending,
               (SELECT count(*) FROM raw_metrics_snapshots WHERE (source, external_id) = ('youtube', video_id))
               AS n_readings, delta_views_24h, delta_views_48h
        FROM ({mart()}) LEFT JOIN ({statements.STREAM_VIEW_DELTAS}) ON external_id = video_id"""
    assert_matches_sql(result_df.drop("is_new", "fetched_at"), expected_sql, tmp_path)
