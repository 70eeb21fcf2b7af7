from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    timestamp_seconds,
)

from reeltide.metrics import queries
from reeltide.metrics import sql as statements
from reeltide.metrics.coverage import approx_distinct_items
from reeltide.metrics.deltas import latest_view_deltas, rolling_gains
from reeltide.metrics.snapshots import take_snapshot
from reeltide.metrics.timelines import growth_curve, view_spine
from reeltide.operators.series import Calendar
from reeltide.plans.warehouse import reading_layout
from reeltide.sources.catalog import create_scratch_table
from reeltide.sources.dataset import load
from tests.support import (
    assert_matches_sql,
    jan,
    collect_rows,
    parametrize_with_sql,
    make_document_row,
    table,
    make_video_record,
)


@parametrize_with_sql(queries, statements)
def test_query_matches_its_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def readings(spark, **points_by_video: list[tuple[float, int | None]]):
    """Build a metrics snapshot DataFrame from each video's (hours since January 1, view count) pairs."""
    rows = [
        ("youtube", video_id, jan(1, hour), views, 0, 0)
        for video_id, points in points_by_video.items()
        for hour, views in points
    ]
    return table(
        spark,
        "raw_metrics_snapshots",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def test_view_deltas_use_latest_snapshot_at_or_before_horizon(spark):
    snapshots_df = readings(
        spark,
        exact=[(0, 10), (6, 20), (6, 25), (6.01, 30), (12, 100)],
        fallen=[(0, 50), (99, 40)],
        lone=[(5, 7)],
        null_latest=[(0, 1), (12, None)],
        null_prior=[(0, 1), (5, None), (12, 9)],
    )
    assert collect_rows(
        latest_view_deltas(snapshots_df, horizons=[6, 12]),
        "external_id",
        "delta_views_6h",
        "delta_views_12h",
    ) == [
        ("exact", 75, 90),
        ("fallen", -10, -10),
        ("lone", 0, 0),
        ("null_latest", None, None),
        ("null_prior", 0, 8),
    ]


def test_rolling_gains_include_prior_snapshot_id(spark):
    snapshots_df = readings(spark, a=[(0, 10), (0, 11), (2, 30), (3, None)])
    gains = collect_rows(
        rolling_gains(snapshots_df, hours=2), "id", "prior_id", "delta_views_2h"
    )
    assert gains == [(0, None, 0), (1, None, 0), (2, 1, 19), (3, 1, None)]


def test_view_spine_supports_hourly_grain_and_forward_fills_earlier_views(spark):
    snapshots_df = readings(
        spark,
        a=[(-5, 10), (2, 15), (2.5, None), (4, 99)],
        late=[(3, None)],
        never=[(4, 1)],
    )
    assert collect_rows(
        view_spine(snapshots_df, Calendar(jan(1), jan(1, 4), "hour"))
    ) == [
        ("a", jan(1, 0), 0, 10, None),
        ("a", jan(1, 1), 0, 10, 0),
        ("a", jan(1, 2), 2, 15, 5),
        ("a", jan(1, 3), 0, 15, 0),
        ("late", jan(1, 3), 1, None, None),
    ]


def test_growth_curve_includes_video_only_between_first_and_last_snapshots(spark):
    snippet = {"publishedAt": jan(1).isoformat()}
    raw_df = table(
        spark,
        "raw_content",
        [
            make_document_row(n, video_id, snippet=snippet)
            for n, video_id in enumerate("ab")
        ],
    )
    snapshots_df = readings(spark, a=[(1.5, 10), (3, 30)], b=[(-1, 2), (500, 9)])
    curve_df = growth_curve(raw_df, snapshots_df, hours=4).filter(
        "content_type = 'regular'"
    )
    assert collect_rows(curve_df, "age_hour", "n_videos", "mean_views") == [
        (1, 1, 2),
        (2, 2, 6),
        (3, 2, 16),
        (4, 1, 2),
    ]


def test_snapshot_append_is_idempotent_and_assigns_new_ids(spark):
    # The second existing row has the same timestamp as the new snapshot.
    snapshots_table = create_scratch_table(
        spark, "readings", reading_layout(), readings(spark, v1=[(0, 1), (8 * 24, 2)])
    )
    raw_df = table(
        spark, "raw_content", [make_document_row(n, f"v{n}") for n in (1, 2, 3)]
    )
    records = [
        make_video_record(1, "hidden likes")
        | {"statistics": {"viewCount": " 12", "commentCount": "-1"}},
        make_video_record(2, "garbled likes")
        | {"statistics": {"viewCount": "12", "likeCount": "1.2K"}},
        make_video_record(9, "not stored") | {"statistics": {"viewCount": "12"}},
    ]
    for _ in range(2):
        batch_df = take_snapshot(
            snapshots_table, raw_df, table(spark, "video_resources", records), jan(9)
        )
        assert collect_rows(batch_df.drop("id", "source")) == [
            ("v1", jan(9), 12, None, -1),
            ("v2", jan(9), None, None, None),
        ]
        assert collect_rows(
            snapshots_table.read().agg(count("*"), count_distinct("id"))
        ) == [(4, 4)]


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    snapshot_rows = collect_rows(
        load(spark, data_dir, "raw_metrics_snapshots"),
        "source",
        "fetched_at",
        "external_id",
    )
    items_by_source_day: dict[tuple, list[str]] = {}
    for source, fetched_at, item in snapshot_rows:
        items_by_source_day.setdefault((source, fetched_at.date()), []).append(item)
    estimates = collect_rows(queries.approx_distinct_tracked(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(items_by_source_day)
    for source, day, n_readings, daily_estimate, weekly_estimate in estimates:
        weekly_items = {
            item
            for days_ago in range(7)
            for item in items_by_source_day.get(
                (source, day - timedelta(days=days_ago)), []
            )
        }
        assert n_readings == len(items_by_source_day[source, day])
        assert daily_estimate == pytest.approx(
            len(set(items_by_source_day[source, day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_items), rel=0.05, abs=2)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    snapshots_df = spark.range(400_000).select(
        lit("youtube").alias("source"),
        (col("id") % 300_000).cast("string").alias("external_id"),
        timestamp_seconds(floor(col("id") / 200_000) * 86_400).alias("fetched_at"),
    )
    assert collect_rows(approx_distinct_items(snapshots_df))[-1][3:] == pytest.approx(
        (200_000, 300_000), rel=0.03
    )
