from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from reeltide.mart import queries
from reeltide.mart import sql as statements
from reeltide.mart.build import (
    FEATURE_LAYOUT,
    TABLE_COLUMNS,
    build_mart,
    build_mart_rows,
    publish_days,
)
from reeltide.mart.history import replay_trending
from reeltide.mart.staging import STAGING_COLUMNS, create_staging_view, staged_videos
from reeltide.operators.series import Calendar
from reeltide.sources.catalog import Database
from reeltide.sources.dataset import load
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    get_final_plan,
    jan,
    collect_rows,
    parametrize_with_sql,
    make_document_row,
    table,
)

NOW = jan(31)


@parametrize_with_sql(queries, statements)
def test_query_matches_its_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def collect_mart_rows(spark, payloads: list[dict], *columns: str) -> list[tuple]:
    raw_df = table(
        spark,
        "raw_content",
        [
            make_document_row(n, f"v{n:03}", **payload)
            for n, payload in enumerate(payloads)
        ],
    )
    return [
        row[1:]
        for row in collect_rows(build_mart_rows(raw_df, NOW, ["video_id", *columns]))
    ]


def video(
    views: int,
    likes: int = 0,
    hours_old: float = 10,
    duration: str = "PT5M",
    **extra_fields: object,
) -> dict:
    return {
        "snippet": {"publishedAt": jan(31, -hours_old).isoformat()},
        "statistics": {"viewCount": str(views), "likeCount": likes},
        "contentDetails": {"duration": duration},
        **extra_fields,
    }


def test_staging_view_prefers_localised_text_and_handles_malformed_fields(spark):
    text_fields = {
        "title": "plain",
        "localized": {"title": "local"},
        "description": "🙂" * 1001,
    }
    payload = {
        "snippet": text_fields | {"publishedAt": "?", "tags": 5},
        "statistics": {"viewCount": "N/A", "likeCount": 3},
    }
    raw_df = table(spark, "raw_content", [make_document_row(1, "a", **payload)])
    create_staging_view(raw_df, NOW, "staged")
    staged_df = spark.sql(
        "SELECT title, length(description), published_at, tags, view_count, like_count FROM staged"
    )
    assert collect_rows(staged_df) == [("local", 1000, None, [], 0, 3)]


def test_engagement_rounds_half_away_from_zero_and_tier_lower_bounds_are_inclusive(
    spark,
):
    videos = [
        video(20_000, 201),
        video(20_000, -201),
        video(0, 9),
        video(30, 3),
        video(100_000, 4_999),
    ]
    assert collect_mart_rows(spark, videos, "engagement_rate", "engagement_tier") == [
        (Decimal("1.01"), "low"),
        (Decimal("-1.01"), "very_low"),
        (Decimal("0"), "very_low"),
        (Decimal("10"), "high"),
        (Decimal("5"), "low"),
    ]


def test_detects_shorts_by_tag_title_or_duration(spark):
    snippets = [
        ({"tags": [None, "shortsfeed"]}, True),
        ({"tags": [None, "Shorts"]}, False),
        ({"title": "x" * 60 + " #SHORTS"}, True),
        ({"title": "shorts" + "🙂" * 44}, True),
        ({"title": "shorts" + "🙂" * 45}, False),
    ]
    durations = [("PT59S", True), ("PT1M", False), ("P1DT2H", True)]
    payloads = [{"snippet": snippet} for snippet, _ in snippets] + [
        video(1, duration=duration) for duration, _ in durations
    ]
    assert collect_mart_rows(spark, payloads, "is_short") == [
        (is_short,) for _, is_short in snippets + durations
    ]


def test_velocity_applies_minimum_age_and_unknown_age_maps_to_oldest_bucket(spark):
    videos = [
        video(60, hours_old=-5),
        video(60, hours_old=24),
        {"statistics": {"viewCount": 60}},
    ]
    assert collect_mart_rows(
        spark, videos, "age_hours", "age_bucket", "views_per_hour"
    ) == [
        (0.0, "0_24h", 10.0),
        (24.0, "24_72h", 2.5),
        (0.0, "7d_plus", 10.0),
    ]


def test_trending_requires_rank_engagement_and_views_regardless_of_youtube_flag(spark):
    baseline_videos = [video(10, 1)] * 36
    top_videos = [
        video(2_999, 300),
        video(3_000, 30),
        video(9_999, 999, duration="PT30S"),
        video(10_000, 70, duration="PT30S"),
        video(50_000, 1, _source_flags={"youtube_trending": True}),
    ]
    assert collect_mart_rows(
        spark,
        baseline_videos + top_videos,
        "vph_pct_in_category",
        "is_trending",
        "trending_reason",
    )[-6:] == [
        (0.0, False, "regular_low_views"),
        (0.9, False, "regular_low_views"),
        (0.925, True, "velocity_percentile"),
        (0.95, False, "velocity_percentile"),
        (0.975, False, "velocity_percentile"),
        (1.0, False, "yt_most_popular"),
    ]


def test_trending_replay_is_point_in_time_correct(spark):
    raw_df = table(
        spark, "raw_content", [make_document_row(1, "a", jan(2, 5), **video(7))]
    )
    snapshot_rows = [
        (1, "youtube", "a", jan(4), 50, None, 1),
        (2, "youtube", "a", jan(4, 9), None, 2, 2),
    ]
    snapshot_rows += [
        (3, "youtube", "a", jan(5, 0.1), 99, 1, 1),
        (4, "forum", "a", jan(3), 1, 1, 1),
    ]
    replayed_df = replay_trending(
        raw_df,
        table(spark, "raw_metrics_snapshots", snapshot_rows),
        Calendar(jan(1), jan(6)),
    )
    assert collect_rows(replayed_df, "as_of", "view_count") == [
        (jan(3), 7),
        (jan(4), 50),
        (jan(5), 50),
    ]


def test_republishing_a_day_overwrites_only_its_partition(spark, tmp_path):
    documents = [
        make_document_row(1, "a", jan(1)),
        make_document_row(2, "b", jan(2)),
        make_document_row(3, "c", jan(2)),
    ]
    raw_df = table(spark, "raw_content", documents)
    mart_df = build_mart(raw_df, NOW, Database(spark, tmp_path).table("mart"))
    features_table = Database(spark, tmp_path).table("features", FEATURE_LAYOUT)
    publish_days(mart_df, features_table)
    first_day_mtimes = get_file_mtimes(
        *tmp_path.glob("features/*/source=youtube/dt=2024-01-01")
    )
    publish_days(mart_df.filter("video_id = 'c'"), features_table)
    published_df = spark.newSession().table(features_table.name)
    assert collect_rows(published_df, "video_id", "dt") == [
        ("a", date(2024, 1, 1)),
        ("c", date(2024, 1, 2)),
    ]
    assert set(published_df.columns) == {*TABLE_COLUMNS, "source"}
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    (obsolete_dir,) = features_table.obsolete_folders()
    assert collect_rows(spark.read.parquet(str(obsolete_dir)), "video_id") == [
        ("b",),
        ("c",),
    ]


def test_filters_are_pushed_down_without_reparsing_payload(spark, awkward_data):
    staged_df = staged_videos(load(spark, awkward_data, "raw_content"), NOW)
    plan = get_final_plan(staged_df.filter((col("view_count") > 0) & col("is_short")))
    assert len(re.findall(r"^\W*(?:\d+\) )?\w+ .*from_json", plan, re.MULTILINE)) == 1
    assert "EqualTo(source,youtube)" in plan


def test_mart_uses_two_shuffles_and_codegen_stays_under_jit_method_size_limit(
    spark, awkward_data, capsys
):
    mart_df = build_mart_rows(load(spark, awkward_data, "raw_content"), NOW)
    assert get_final_plan(mart_df).count("Exchange") == 2
    mart_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_parses_only_fields_needed_for_requested_columns(spark, awkward_data):
    plan = get_final_plan(queries.engagement_metrics(spark, awkward_data))
    assert "viewCount" in plan and "snippet" not in plan


def test_each_column_can_be_selected_individually(spark, awkward_data):
    raw_df = load(spark, awkward_data, "raw_content")
    assert all(
        build_mart_rows(raw_df, NOW, [name]).columns == [name]
        for name in {*TABLE_COLUMNS, *STAGING_COLUMNS}
    )


def test_large_mart_reads_staged_table_instead_of_raw_content(
    spark, awkward_data, as_if_huge
):
    mart_df = build_mart_rows(load(spark, awkward_data, "raw_content"), NOW)
    assert not any("raw_content" in file for file in mart_df.inputFiles())
    assert "payload" not in get_final_plan(mart_df)
