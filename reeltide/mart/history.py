"""Reconstruct historical trending labels for backtests and point-in-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from reeltide.functions.times import instant, ceil_periods_between
from reeltide.mart import trending
from reeltide.mart.engagement import engagement_ratio
from reeltide.mart.features import with_velocity
from reeltide.mart.staging import staged_videos
from reeltide.operators.ranking import latest_per_key
from reeltide.operators.series import Calendar, integers_between
from reeltide.operators.windows import SlicedWindow, median_of_ranked
from reeltide.runtime.scratch import materialize
from reeltide.sources.dataset import filter_videos

_COUNT_COLUMNS = ("view_count", "like_count", "comment_count")


def replay_trending(
    raw: DataFrame, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute each video's velocity, percentiles and label at the start (``as_of``) of each ``calendar`` period.

    Only data fetched by ``as_of`` is used. Counts come from the video's latest snapshot with a non-null view count,
    falling back to its raw document if there is none yet.
    """
    last_period = calendar.length() - 1
    available_from = greatest(
        ceil_periods_between(instant(calendar.start), "fetched_at", calendar.unit),
        lit(0),
    )

    # Deduplicate to one snapshot per video and period before aggregating or joining.
    eligible = filter_videos(snapshots).filter(
        col("view_count").isNotNull() & (available_from <= last_period)
    )
    latest = latest_per_key(
        eligible.withColumn("moment", available_from),
        ["external_id", "moment"],
        ["fetched_at", "id"],
    )
    update = struct(
        "moment", *(coalesce(name, lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )
    updates = latest.groupBy(col("external_id").alias("video_id")).agg(
        collect_list(update).alias("updates")
    )

    static_columns = [
        "video_id",
        "category_id",
        "channel_id",
        "published_at",
        "is_short",
    ]
    videos = staged_videos(
        raw, calendar.end, [*static_columns, *_COUNT_COLUMNS, "fetched_at"]
    )
    initial_counts = struct(lit(-1).cast("bigint").alias("moment"), *_COUNT_COLUMNS)
    timeline = sort_array(array_append(coalesce("updates", array()), initial_counts))
    valid_until = coalesce(get("timeline", col("step") + 1)["moment"] - 1, last_period)
    point_in_time = (
        videos.join(updates, "video_id", "left")
        .select(
            *static_columns,
            available_from.alias("stored_from"),
            timeline.alias("timeline"),
        )
        .select("*", posexplode("timeline").alias("step", "counts"))
        .withColumn(
            "moment",
            explode(
                integers_between(greatest("counts.moment", "stored_from"), valid_until)
            ),
        )
        .select(*static_columns, calendar.start_of("moment").alias("as_of"), "counts")
        .withColumns(
            {
                "view_count": col("counts.view_count"),
                "engagement_ratio_raw": engagement_ratio(
                    *(col("counts")[name] for name in _COUNT_COLUMNS)
                ),
            }
        )
    )

    n_rows = (
        filter_videos(raw)
        .agg(F.sum(greatest(last_period + 1 - available_from, lit(0))))
        .first()[0]
        or 0
    )
    ranking_inputs = with_velocity(point_in_time, col("as_of")).select(
        "as_of", *trending.RANKING_INPUTS, *trending.LABEL_INPUTS
    )
    return trending.with_percentiles(ranking_inputs, n_rows, within=["as_of"]).select(
        "as_of",
        "video_id",
        "view_count",
        "age_bucket",
        "views_per_hour",
        *trending.COHORTS,
        trending.is_trending().alias("is_trending"),
    )


def backtest_trending(
    raw: DataFrame, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate next-period outcomes by age bucket and trending label for every ``as_of`` except the last.

    View gain is measured only if a video has a view count snapshot in both the periods before and after ``as_of``.
    """
    snapshot_as_of = calendar.start_of(
        ceil_periods_between(instant(calendar.start), "fetched_at", calendar.unit)
    )
    view_snapshots = filter_videos(snapshots).filter(col("view_count").isNotNull())
    freshness_flags = (
        view_snapshots.select("external_id", snapshot_as_of, lit(True))
        .toDF("video_id", "as_of", "fresh")
        .distinct()
    )
    video_window = Window.partitionBy("video_id").orderBy("as_of")
    fresh_views = when(col("fresh"), col("view_count"))
    group_keys = ["as_of", "age_bucket", "is_trending"]
    outcomes = (
        replay_trending(raw, snapshots, calendar)
        .join(freshness_flags, ["video_id", "as_of"], "left")
        .select(
            *group_keys,
            "video_id",
            lead("is_trending").over(video_window).alias("trending_next"),
            (lead(fresh_views).over(video_window) - fresh_views).alias("gain"),
        )
        .filter(col("trending_next").isNotNull())
    )
    outcomes = materialize(outcomes, "backtest")
    ranked = SlicedWindow(outcomes, [*group_keys, col("gain").isNull()], ["gain"]).rank(
        outcomes, "video_id"
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("n_videos"),
        count_if("trending_next").alias("n_trending_next"),
        count("gain").alias("n_measured"),
        coalesce(F.sum("gain"), lit(0)).alias("total_gain"),
        median_of_ranked("gain").alias("median_gain"),
    )
