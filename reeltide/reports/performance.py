"""Video performance by category, topic, publish slot, title signal and competitor. All reports take mart rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from reeltide.functions.numbers import safe_divide, to_wide_decimal
from reeltide.mart.features import TITLE_SIGNALS
from reeltide.operators.joins import lookup_join
from reeltide.operators.ranking import top_per_group
from reeltide.operators.windows import (
    SlicedWindow,
    median_of_ranked,
    materialize_if_large,
)


def _join_view_gains(mart: DataFrame, gains: DataFrame) -> DataFrame:
    return mart.join(
        gains.withColumnRenamed("external_id", "video_id"), "video_id", "left"
    )


def _total(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def get_fastest_trending(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` trending videos by views per hour for each category and content type."""
    group_cols = ["category_id", "content_type"]
    top_videos = top_per_group(
        mart.filter("is_trending"),
        group_cols,
        [desc("views_per_hour"), "video_id"],
        limit,
    )
    return top_videos.select(
        *group_cols, "place", "video_id", "title", "views_per_hour", "trending_reason"
    )


def momentum_by_topic(mart: DataFrame, gains: DataFrame) -> DataFrame:
    """Return the video count, trending count, view gains and top-gaining video for each stored topic."""
    topics = _join_view_gains(mart, gains).withColumn(
        "topic", explode(array_distinct("detected_topics"))
    )
    gain = col("delta_views_24h")
    return (
        topics.dropna(subset="topic")
        .groupBy("topic")
        .agg(
            count("*").alias("n_videos"),
            count_if("is_trending").alias("n_trending"),
            count(gain).alias("n_tracked"),
            _total("delta_views_24h").alias("gained_24h"),
            _total("delta_views_48h").alias("gained_48h"),
            min_by("video_id", when(gain.isNotNull(), struct(-gain, "video_id"))).alias(
                "top_video_id"
            ),
        )
    )


def performance_by_slot(mart: DataFrame, n_videos: int) -> DataFrame:
    """Return mean engagement, exact median velocity and trending share per content type, publish weekday and hour.

    ``n_videos`` is the mart's row count. The median uses a sliced rank to avoid collecting a slot's values in one task.
    """
    slot_cols = ["content_type", "day_of_week", "hour_of_day"]
    dated_videos = materialize_if_large(mart.dropna(subset="day_of_week"), n_videos)
    ranked = SlicedWindow(dated_videos, slot_cols, ["views_per_hour"], n_videos).rank(
        dated_videos, "video_id"
    )
    return ranked.groupBy(*slot_cols).agg(
        count("*").alias("n_videos"),
        avg("engagement_ratio_raw").alias("mean_engagement"),
        median_of_ranked("views_per_hour").alias("median_views_per_hour"),
        (count_if("is_trending") / count("*")).alias("trending_share"),
    )


def lift_by_title_signal(mart: DataFrame) -> DataFrame:
    """Return mean engagement of viewed videos with and without each title signal, and the ratio, per content type."""

    def build_signal_stats(signal: str) -> Column:
        has_signal = col(signal)
        engagement = col("engagement_ratio_raw")
        return struct(
            lit(signal).alias("signal_name"),
            count_if(has_signal).alias("n_with"),
            count_if(~has_signal).alias("n_without"),
            avg(when(has_signal, engagement)).alias("mean_with"),
            avg(when(~has_signal, engagement)).alias("mean_without"),
        )

    viewed_videos = mart.filter(col("view_count") > 0)
    stats = viewed_videos.groupBy("content_type").agg(
        array(*map(build_signal_stats, TITLE_SIGNALS)).alias("signals")
    )
    signals = stats.select("content_type", inline("signals"))
    return signals.withColumn("lift", safe_divide("mean_with", "mean_without"))


def build_channel_scorecard(
    resolved_handles: DataFrame, mart: DataFrame, gains: DataFrame
) -> DataFrame:
    """Return the channel's video counts, total views, engagement and recent view gains for each resolved handle."""
    views = F.sum("view_count")
    reactions = (
        F.sum(to_wide_decimal("like_count")) + F.sum(to_wide_decimal("comment_count"))
    ).cast("double")
    channel_stats = (
        _join_view_gains(mart, gains)
        .groupBy("channel_id")
        .agg(
            count("*").alias("n_videos"),
            count_if("is_short").alias("n_shorts"),
            count_if("is_trending").alias("n_trending"),
            views.alias("total_views"),
            when(views > 0, reactions / views).alias("engagement"),
            _total("delta_views_24h").alias("gained_24h"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    scorecards = lookup_join(
        resolved_handles.select("handle", "channel_id"),
        channel_stats,
        ["channel_id"],
        "left",
        spread_by="handle",
    )
    return scorecards.fillna(
        0, ["n_videos", "n_shorts", "n_trending", "total_views", "gained_24h"]
    )
