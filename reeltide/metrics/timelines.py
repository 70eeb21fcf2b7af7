"""Resample irregular readings to regular intervals: calendar periods or hours since publication.

Each job first aggregates to one row per item and period. Downstream windows and arrays are therefore bounded by the
number of periods, regardless of how often an item was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from reeltide.functions.times import (
    EPOCH,
    floor_periods_between,
    ceil_periods_between,
    utc_date,
)
from reeltide.mart.shorts import content_type
from reeltide.mart.staging import staged_videos
from reeltide.metrics.deltas import view_series
from reeltide.operators.joins import lookup_join
from reeltide.operators.ranking import latest_per_key
from reeltide.operators.series import Calendar, integer_series, integers_between
from reeltide.operators.values import collect_ordered_lists


def daily_series(readings: DataFrame) -> DataFrame:
    """Collect each item's last reading per UTC day into parallel date-ordered arrays, omitting days without one."""
    with_day = readings.withColumn("day", utc_date("fetched_at"))
    daily_readings = latest_per_key(
        with_day, ["external_id", "source", "day"], ["fetched_at", "id"]
    )
    counters = {
        f"{name}s": name for name in ("view_count", "like_count", "comment_count")
    }
    return collect_ordered_lists(
        daily_readings,
        ["source", "external_id"],
        ["day"],
        {"reading_dates": "day", **counters},
    )


def view_spine(readings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each video's forward-filled view count and its delta per calendar period, from its first reading on.

    Readings before the calendar start provide the initial view count but are excluded from ``n_readings``.
    """
    period = calendar.number_of("fetched_at")
    last_views = max_by(
        "view_count", when(col("view_count").isNotNull(), struct("fetched_at", "id"))
    )
    observed_periods = (
        view_series(readings)
        .filter(period < calendar.length())
        .groupBy("external_id", greatest(period, lit(0)).alias("read_in"))
        .agg(count_if(period >= 0).alias("n_readings"), last_views.alias("views"))
    )
    window = Window.partitionBy("external_id").orderBy("read_in")
    last_known_views = last("views", ignorenulls=True)
    intervals = observed_periods.withColumns(
        {
            "view_count": last_known_views.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "views_before": last_known_views.over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_read_in": coalesce(lead("read_in").over(window), calendar.length()),
        }
    )
    is_observed = col("period") == col("read_in")
    previous_views = when(is_observed, col("views_before")).otherwise(col("view_count"))
    return intervals.withColumn(
        "period", explode(sequence("read_in", col("next_read_in") - 1))
    ).select(
        "external_id",
        calendar.start_of("period").alias("period_start"),
        when(is_observed, col("n_readings")).otherwise(0).alias("n_readings"),
        "view_count",
        (col("view_count") - previous_views).alias("views_gained"),
    )


def growth_curve(
    raw_content: DataFrame, readings: DataFrame, hours: int = 168
) -> DataFrame:
    """Compute the mean view count of shorts and regular videos for each of their first ``hours`` hours.

    A video is included at a given hour only if it has a reading at or before that hour and one at or after it, so
    that videos that are too recent or no longer polled do not flatten the curve.
    """
    staged = staged_videos(
        raw_content, EPOCH, ["video_id", "document_id", "published_at", "is_short"]
    )
    videos = staged.dropna(subset="published_at").withColumnRenamed(
        "video_id", "external_id"
    )
    non_null_readings = view_series(readings).filter(col("view_count").isNotNull())
    effective_hour = ceil_periods_between("published_at", "fetched_at", "hour")
    hourly_views = (
        lookup_join(non_null_readings, videos, ["external_id"], "inner", spread_by="id")
        .withColumn(
            "first_hour", least(greatest(effective_hour, lit(1)), lit(hours + 1))
        )
        .groupBy("document_id", "is_short", "first_hour")
        .agg(
            max_by("view_count", struct("fetched_at", "id")).alias("views"),
            F.max(floor_periods_between("published_at", "fetched_at", "hour")).alias(
                "hours_passed"
            ),
        )
    )
    next_observed_hour = lead("first_hour").over(
        Window.partitionBy("document_id").orderBy("first_hour")
    )
    hourly_means = (
        hourly_views.withColumn(
            "last_hour",
            least(coalesce(next_observed_hour - 1, "hours_passed"), lit(hours)),
        )
        .withColumn(
            "age_hour", explode(integers_between(col("first_hour"), col("last_hour")))
        )
        .groupBy("is_short", "age_hour")
        .agg(count("*").alias("n_videos"), avg("views").alias("mean_views"))
    )
    hour_spine = integer_series(raw_content.sparkSession, hours, "age_hour")
    grid = hour_spine.withColumn("is_short", explode(lit([True, False])))
    return grid.join(hourly_means, ["is_short", "age_hour"], "left").select(
        content_type(col("is_short")).alias("content_type"),
        col("age_hour").cast("int"),
        coalesce("n_videos", lit(0)).alias("n_videos"),
        "mean_views",
    )
