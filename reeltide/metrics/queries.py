"""Predefined queries over the counter readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltide.functions.times import EPOCH, instant, utc_date
from reeltide.metrics.coverage import approx_distinct_items
from reeltide.metrics.deltas import latest_view_deltas, rolling_gains, find_view_drops
from reeltide.metrics.snapshots import take_snapshot
from reeltide.metrics.timelines import daily_series, growth_curve, view_spine
from reeltide.operators.series import Calendar
from reeltide.operators.values import aggregate_per_key
from reeltide.sources.dataset import REPORTING_TIME, load
from reeltide.sources.working_copy import OverlayTable


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_metrics_snapshots")


def append_metric_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Append one reading per stored video to a working copy of the readings table and return the new batch."""
    snapshots = OverlayTable(spark, data_dir, "raw_metrics_snapshots")
    raw_content = load(spark, data_dir, "raw_content")
    video_records = load(spark, data_dir, "video_resources")
    return take_snapshot(snapshots, raw_content, video_records, now).drop("id")


def view_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's 24-hour and 48-hour view deltas as of its latest reading."""
    return latest_view_deltas(_load_readings(spark, data_dir))


def rolling_view_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour view delta for every video reading."""
    return rolling_gains(_load_readings(spark, data_dir))


def view_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings where a video's view count decreased. These explain negative deltas."""
    return find_view_drops(_load_readings(spark, data_dir))


def latest_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load watermark of each expected source, defaulting to the epoch if it has no readings."""
    sources = ["youtube", "forum", "podcast"]
    watermarks = aggregate_per_key(
        _load_readings(spark, data_dir),
        "source",
        sources,
        F.max("fetched_at"),
        default=instant(EPOCH),
    )
    return watermarks.withColumnRenamed("value", "loaded_until")


def snapshot_series_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily counters as one array per column, ready for charting."""
    return daily_series(_load_readings(spark, data_dir))


def daily_view_spine(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each video's daily view count and delta for the last 30 days, forward-filling missing counts."""
    spine = view_spine(
        _load_readings(spark, data_dir), Calendar(now - timedelta(days=30), now, "day")
    )
    date_day = utc_date("period_start").alias("date_day")
    return spine.select(
        "external_id", date_day, "n_readings", "view_count", "views_gained"
    )


def view_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean view count of shorts and regular videos for each hour of their first week."""
    return growth_curve(
        load(spark, data_dir, "raw_content"), _load_readings(spark, data_dir)
    )


def approx_distinct_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items polled each day and over the trailing 7 days."""
    return approx_distinct_items(_load_readings(spark, data_dir))
