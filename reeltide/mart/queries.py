"""Predefined queries over the staging view and the engagement mart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltide.functions.times import start_of_date, utc_date
from reeltide.mart.build import (
    FEATURE_LAYOUT,
    MART_COLUMNS,
    TABLE_COLUMNS,
    build_mart,
    build_mart_rows,
    publish_days,
)
from reeltide.mart.features import TITLE_SIGNALS
from reeltide.mart.history import backtest_trending, replay_trending
from reeltide.mart.staging import create_staging_view
from reeltide.mart.trending import COHORTS, RANKING_INPUTS
from reeltide.operators.series import Calendar
from reeltide.sources.catalog import create_scratch_table
from reeltide.sources.dataset import REPORTING_TIME, load, filter_videos


def stage_videos(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Parse the raw video documents into 27 typed columns and register them as the temp view ``staged_videos``."""
    return create_staging_view(load(spark, data_dir, "raw_content"), now)


def build_engagement_mart(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Write the 45-column mart of title signals, age, velocity, cohort ranks and trending label, and read it back."""
    return build_mart(
        load(spark, data_dir, "raw_content"), now, create_scratch_table(spark, "mart")
    ).select(*MART_COLUMNS)


def strict_mart_build(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Quarantine malformed videos, build the mart in strict mode, and return each video's validation status."""
    raw = load(spark, data_dir, "raw_content")
    quarantine = create_scratch_table(spark, "quarantine")
    mart = build_mart(
        raw,
        now,
        create_scratch_table(spark, "mart"),
        strict=True,
        quarantine=quarantine,
    )
    rejected = quarantine.read().selectExpr(
        "external_id AS video_id", "false AS accepted", "bad_fields"
    )
    metric_columns = ["view_count", "vph_pct_in_category", "is_trending"]
    accepted = mart.selectExpr(
        "video_id", "true AS accepted", "array() AS bad_fields", *metric_columns
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view, like and comment counts with its engagement ratio, rate and tier."""
    count_columns = ["view_count", "like_count", "comment_count"]
    columns = [
        "video_id",
        *count_columns,
        "engagement_ratio_raw",
        "engagement_rate",
        "engagement_tier",
    ]
    return build_mart_rows(
        load(spark, data_dir, "raw_content"), REPORTING_TIME, columns
    )


def detect_shorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's duration and length bucket, and whether its tags, title or duration make it a short."""
    columns = [
        "video_id",
        "duration_seconds",
        "is_short",
        "content_type",
        "content_length_bucket",
    ]
    return build_mart_rows(
        load(spark, data_dir, "raw_content"), REPORTING_TIME, columns
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's length and its flags for numbers, questions, pronouns and keyword categories."""
    return build_mart_rows(
        load(spark, data_dir, "raw_content"),
        REPORTING_TIME,
        ["video_id", "title_len", *TITLE_SIGNALS],
    )


def age_velocity(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each video's publish hour and weekday, age, and views per hour (total and per 1,000 subscribers)."""
    age_columns = ["age_hours", "age_hours_capped", "age_bucket"]
    columns = [
        "video_id",
        "hour_of_day",
        "day_of_week",
        *age_columns,
        "views_per_hour",
        "views_per_hour_per_1k_subs",
    ]
    return build_mart_rows(load(spark, data_dir, "raw_content"), now, columns)


def cohort_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each video's exact velocity percentile within its category and channel cohorts."""
    return build_mart_rows(
        load(spark, data_dir, "raw_content"), now, [*RANKING_INPUTS, *COHORTS]
    )


def trending_labels(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return whether each video is trending in its cohort, with the primary reason code."""
    return build_mart_rows(
        load(spark, data_dir, "raw_content"),
        now,
        ["video_id", "is_trending", "trending_reason"],
    )


def _last_thirty_days(now: datetime) -> Calendar:
    return Calendar(now - timedelta(days=29), now + timedelta(days=1))


def trending_history(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return point-in-time trending labels for ``now`` and each of the previous 29 days."""
    snapshots = load(spark, data_dir, "raw_metrics_snapshots")
    return replay_trending(
        load(spark, data_dir, "raw_content"), snapshots, _last_thirty_days(now)
    )


def trending_backtest(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Backtest the trending label against next-day view gains and labels for each of the previous 29 days."""
    snapshots = load(spark, data_dir, "raw_metrics_snapshots")
    return backtest_trending(
        load(spark, data_dir, "raw_content"), snapshots, _last_thirty_days(now)
    )


def publish_feature_days(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Publish the mart by fetch date, rebuild the latest partition as of the next day, and read back all partitions."""
    raw = load(spark, data_dir, "raw_content")
    feature_table = create_scratch_table(spark, "features", FEATURE_LAYOUT)
    publish_days(build_mart_rows(raw, now, TABLE_COLUMNS), feature_table)
    latest_date = lit(filter_videos(raw).agg(utc_date(F.max("fetched_at"))).first()[0])
    is_latest_date = col("fetched_at") >= start_of_date(latest_date)
    publish_days(
        build_mart_rows(
            raw, now + timedelta(days=1), TABLE_COLUMNS, only=is_latest_date
        ),
        feature_table,
    )
    published = feature_table.read()
    return published.select(
        "video_id",
        "dt",
        "view_count",
        "age_hours",
        "age_bucket",
        "views_per_hour",
        "is_trending",
    )
