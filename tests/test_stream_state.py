"""Tests for the two streaming jobs that use custom stateful processing."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, length, lit, timestamp_seconds

from reeltide.metrics.deltas import latest_view_deltas, view_series
from reeltide.plans.warehouse import Warehouse
from reeltide.runtime.session import settings
from reeltide.runtime.sizing import STATE_GROUPS_SETTING
from reeltide.sources.dataset import load
from reeltide.streaming import sql as statements
from reeltide.streaming.feed import read_file_stream, replay_table_in_order
from reeltide.streaming.readings import ViewGains
from reeltide.streaming.recent import FreshRecords
from reeltide.streaming.trails import ReadingHistories
from tests.support import (
    assert_matches_sql,
    jan,
    collect_rows,
    stop,
    make_document_row,
    table,
)

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture
def arrive(spark, tmp_path):
    """Append an input file, run a job on all available data, and return its state store row count."""

    def run(job, schema_name: str, rows: list) -> int:
        table(spark, schema_name, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "arrivals")
        )
        query = job.start(read_file_stream(spark, tmp_path / "arrivals", schema_name))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    return run


def test_deduplicates_for_exactly_seven_days_across_restarts_then_evicts_state(
    spark, tmp_path, arrive
):
    stored_df = table(
        spark,
        "raw_content",
        [make_document_row(1, "kept", jan(2)), (2, "forum", "a", jan(1), "{}")],
    )
    week = 7 * 24
    # Each record is (fetch_id, video_id, hour, expected to be emitted).
    batches = [
        [
            (3, "a", 0, False),
            (2, "a", 0, True),
            (4, "", 0, False),
            (5, None, 0, False),
            (6, "kept", 23, True),
        ],
        [(7, "a", week - 1, False), (8, "A", week, True), (9, "b", week, True)],
        [
            (10, "a", week, False),
            (11, "a", week + MICROSECOND_IN_HOURS, True),
            (12, "kept", 24 + week, False),
        ],
        [
            (15, "c", 900, True),
            (14, "c", 600, False),
            (13, "c", 500, True),
            (16, "kept", 500, True),
        ],
    ]
    expected, state_row_counts = [], []
    for batch in batches:
        job = FreshRecords(spark, tmp_path / "job", stored_df)
        records = [
            {
                "fetch_id": n,
                "run_id": 1,
                "video_id": video_id,
                "fetched_at": jan(1, hour),
            }
            for n, video_id, hour, _ in batch
        ]
        state_row_counts.append(arrive(job, "video_resources", records))
        expected += [(fetch_id,) for fetch_id, *_, emitted in batch if emitted]
        assert collect_rows(job.result(), "fetch_id") == sorted(expected)
    assert state_row_counts == [2, 4, 4, 1]
    assert collect_rows(job.late_records()) == []


def test_records_behind_watermark_are_written_to_late_output_exactly_once(
    spark, tmp_path, arrive, caplog
):
    stored_df = table(spark, "raw_content", [make_document_row(1, "kept", jan(1))])
    failing_job, job = (
        FreshRecords(spark, tmp_path / "job", stored_df) for _ in range(2)
    )

    def make_records(*fetches: tuple) -> list[dict]:
        return [
            {
                "fetch_id": n,
                "run_id": 1,
                "video_id": video_id,
                "fetched_at": jan(1, hour),
            }
            for n, video_id, hour in fetches
        ]

    def handle_and_stop(batch_df, batch_id):
        FreshRecords.handle(failing_job, batch_df, batch_id)
        stop()

    arrive(job, "video_resources", make_records((1, "a", 99.25), (2, "b", 100)))
    failing_job.handle = handle_and_stop
    mixed_records = make_records(
        (3, "c", 50),
        (4, "kept", 50),
        (5, None, 50),
        (6, "a", 99.5),
        (7, "d", 99.75),
        (8, "e", 99),
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        arrive(failing_job, "video_resources", mixed_records)
    job.catch_up(read_file_stream(spark, tmp_path / "arrivals", "video_resources"))
    arrive(job, "video_resources", make_records((9, "f", 10)))
    assert collect_rows(job.result(), "fetch_id") == [(1,), (2,), (7,)]
    assert collect_rows(job.late_records(), "fetch_id", "video_id") == [
        (3, "c"),
        (8, "e"),
        (9, "f"),
    ]
    assert "2 records came too late" in caplog.text


def test_batch_retry_is_idempotent_with_custom_deduplication_window(
    spark, awkward_data, tmp_path
):
    stream = replay_table_in_order(
        spark, awkward_data, "video_resources", ["fetched_at", "fetch_id"], batches=4
    )
    failing_job, restarted_job = (
        FreshRecords(spark, tmp_path, load(spark, awkward_data, "raw_content"), days=1)
        for _ in range(2)
    )

    def handle_and_stop(batch_df, batch_id):
        FreshRecords.handle(failing_job, batch_df, batch_id)
        if batch_id == 1:
            stop()

    failing_job.handle = handle_and_stop
    with pytest.raises(StreamingQueryException, match="Stopped"):
        failing_job.catch_up(stream)
    result_df = restarted_job.catch_up(stream).select(
        "fetch_id", "run_id", "video_id", "fetched_at", "snippet.title"
    )
    assert_matches_sql(
        result_df,
        statements.STREAM_SKIP_RECENT.replace("168 HOURS", "24 HOURS"),
        awkward_data,
    )


def test_view_gains_fall_back_to_table_when_history_exceeds_state_limit(
    spark, tmp_path, arrive, as_if_huge
):
    rng = random.Random(1)
    snapshot_ids = iter(range(10**6))
    job = ViewGains(
        spark, tmp_path / "job", Warehouse(spark, tmp_path).snapshots, longest_trail=4
    )
    hours_per_batch = [
        {
            "live": [0, *range(470, 500)],
            "calm": [400, 450, 450, 500],
            "new": range(490, 500),
        },
        {"live": [*range(440, 460), 505], "calm": [455, 300]},
        {"live": [600], "new": [520]},
    ]
    for hours in hours_per_batch:
        fetches = [
            (video_id, jan(1, hour)) for video_id in hours for hour in hours[video_id]
        ]
        rows = [
            (next(snapshot_ids), "youtube", *fetch, 2**62 + rng.randrange(999), 0, 0)
            for fetch in fetches
        ]
        assert arrive(job, "raw_metrics_snapshots", rows) == 3
        assert collect_rows(job.result()) == collect_rows(
            latest_view_deltas(spark.read.parquet(str(tmp_path / "arrivals")))
        )


def test_each_task_emits_one_bounded_history_per_video(spark):
    columns = {
        "source": lit("youtube"),
        "external_id": lit("live"),
        "view_count": col("id"),
    }
    readings_df = spark.range(200_000, numPartitions=2).withColumns(
        columns | {"fetched_at": timestamp_seconds("id")}
    )
    sizes = collect_rows(
        ReadingHistories([24], longest=10).of(view_series(readings_df)), length("trail")
    )
    assert len(sizes) == 2 and max(sizes) < (500,)


def test_shared_state_groups_keep_exact_gains_and_group_count_across_restarts(
    spark, tmp_path, arrive
):
    rng = random.Random(2)
    snapshot_ids = iter(range(10**6))
    snapshots = Warehouse(spark, tmp_path).snapshots
    video_ids = ["", 'a "b"', "é\0", *(f"v{n}" for n in range(60))]
    for n_groups, batch_video_ids in [(3, video_ids[:50]), (7, video_ids[20:])]:
        fetches = [
            (rng.choice(batch_video_ids), jan(1, rng.randrange(120)))
            for _ in range(300)
        ]
        views = [rng.choice([None, 2**62 + rng.randrange(999), 2**62]) for _ in fetches]
        rows = [
            (next(snapshot_ids), "youtube", *fetch, count, 0, 0)
            for fetch, count in zip(fetches, views, strict=True)
        ]
        job = ViewGains(spark, tmp_path / "job", snapshots, longest_trail=5)
        with settings(
            spark,
            {
                STATE_GROUPS_SETTING: n_groups,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            },
        ):
            assert arrive(job, "raw_metrics_snapshots", rows) == 3
        assert collect_rows(job.result()) == collect_rows(
            latest_view_deltas(spark.read.parquet(str(tmp_path / "arrivals")))
        )


def test_videos_in_same_state_group_are_deduplicated_and_evicted_independently(
    spark, tmp_path, arrive
):
    job = FreshRecords(spark, tmp_path / "job", table(spark, "raw_content", []), days=1)
    # Each record is (fetch_id, video_id, hour, expected to be emitted).
    batches = [
        [
            (2, "a", 0, False),
            (1, "a", 0, True),
            (3, "b", 0, True),
            (4, "c", 10, True),
            (5, "b", 20, False),
        ],
        [
            (6, "a", 24, False),
            (8, "a", 49, False),
            (7, "a", 25, True),
            (9, "c", 34, False),
            (10, "d", 49, True),
        ],
    ]
    for batch in batches:
        records = [
            {
                "fetch_id": n,
                "run_id": 1,
                "video_id": video_id,
                "fetched_at": jan(1, hour),
            }
            for n, video_id, hour, _ in batch
        ]
        with settings(spark, {STATE_GROUPS_SETTING: 1}):
            assert arrive(job, "video_resources", records) == 1
    assert collect_rows(job.result(), "fetch_id") == sorted(
        (n,) for batch in batches for n, *_, emitted in batch if emitted
    )
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert collect_rows(state_df, explode("value.groupState.video_ids")) == [
        ("a",),
        ("d",),
    ]
