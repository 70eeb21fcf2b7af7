"""Report entry points. Each derives only the mart columns it needs from the stored documents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reeltide.channels.queries import resolve_channel_handles
from reeltide.gates.rules import load_niche_topics, load_rules
from reeltide.mart.build import build_mart_rows
from reeltide.mart.features import TITLE_SIGNALS
from reeltide.metrics.deltas import latest_view_deltas
from reeltide.plans.ingest import ApiResponses, IngestSettings
from reeltide.reports import collection, performance, tags, velocity
from reeltide.reports.charts import compute_chart_streaks
from reeltide.reports.links import aggregate_link_campaigns
from reeltide.reports.niches import cluster_tags_into_niches
from reeltide.reports.search import search
from reeltide.runtime.sizing import count_unless_tiny
from reeltide.sources.dataset import REPORTING_TIME, load, filter_videos

_VELOCITY_COLUMNS = ("video_id", "category_id", "age_bucket", "views_per_hour")


def _load_mart(
    spark: SparkSession, data_dir: str, now: datetime, *columns: str
) -> DataFrame:
    return build_mart_rows(load(spark, data_dir, "raw_content"), now, columns)


def top_trending_per_category(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the top ten trending videos by views per hour for each category and content type, with trending reasons."""
    columns = (
        "video_id",
        "title",
        "category_id",
        "content_type",
        "views_per_hour",
        "is_trending",
        "trending_reason",
    )
    return performance.get_fastest_trending(_load_mart(spark, data_dir, now, *columns))


def topic_momentum(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the view gains and top-gaining video for each topic."""
    mart = _load_mart(
        spark, data_dir, now, "video_id", "detected_topics", "is_trending"
    )
    return performance.momentum_by_topic(
        mart, latest_view_deltas(load(spark, data_dir, "raw_metrics_snapshots"))
    )


def posting_time_performance(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return video performance by content type, publish weekday and hour."""
    slot_cols = ("content_type", "day_of_week", "hour_of_day")
    mart = _load_mart(
        spark,
        data_dir,
        now,
        "video_id",
        *slot_cols,
        "engagement_ratio_raw",
        "views_per_hour",
        "is_trending",
    )
    return performance.performance_by_slot(
        mart, count_unless_tiny(filter_videos(load(spark, data_dir, "raw_content")))
    )


def title_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement lift of videos with each title signal over videos without it."""
    columns = ("content_type", "view_count", "engagement_ratio_raw", *TITLE_SIGNALS)
    return performance.lift_by_title_signal(
        _load_mart(spark, data_dir, REPORTING_TIME, *columns)
    )


def competitor_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return video and trending counts, total views, engagement and 24-hour view gain for each watchlist channel."""
    count_cols = ("view_count", "like_count", "comment_count")
    mart = _load_mart(
        spark,
        data_dir,
        now,
        "video_id",
        "channel_id",
        "published_at",
        "is_short",
        "is_trending",
        *count_cols,
    )
    gains = latest_view_deltas(
        load(spark, data_dir, "raw_metrics_snapshots"), horizons=[24]
    )
    return performance.build_channel_scorecard(
        resolve_channel_handles(spark, data_dir), mart, gains
    )


def search_videos(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the 100 most recent English videos that mention each niche topic, with a 30-day lookback."""
    raw = load(spark, data_dir, "raw_content")
    return search(
        raw,
        load_niche_topics(spark, data_dir),
        "en",
        published_from=now - timedelta(days=30),
    )


def description_link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts and campaigns linked from video descriptions, with the total views of the linking videos."""
    return aggregate_link_campaigns(load(spark, data_dir, "raw_content"))


def approx_cohort_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate each video's velocity percentile in its category cohort without ranking the cohort."""
    return velocity.estimate_percentiles(
        _load_mart(spark, data_dir, now, *_VELOCITY_COLUMNS)
    )


def approx_velocity_cutoffs(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the 50th, 90th and 95th percentiles of views per hour for each cohort."""
    return velocity.compute_velocity_cutoffs(
        _load_mart(spark, data_dir, now, *_VELOCITY_COLUMNS)
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that appear on at least 1% of videos."""
    return tags.find_frequent_tags(
        load(spark, data_dir, "raw_content")
    ).withColumnRenamed("n_videos", "est_videos")


def tag_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags into content niches."""
    return cluster_tags_into_niches(load(spark, data_dir, "raw_content"))


def popular_chart_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks in each region's most-popular chart: entry and exit times, poll count and best rank."""
    return compute_chart_streaks(load(spark, data_dir, "api_pages"))


def daily_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API quota used, refunded for failed calls and remaining on each quota day."""
    calls = collection.api_calls(
        load(spark, data_dir, "api_pages"), load(spark, data_dir, "api_requests")
    )
    return collection.quota_by_day(calls)


def run_budget_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quota check before each ingest run: estimated cost, whether enough quota remained, and actual usage."""
    return collection.compute_run_budgets(
        load(spark, data_dir, "api_pages"), load(spark, data_dir, "api_requests")
    )


def query_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota cost per relevant video of each search term, channel handle and region, to prune costly ones."""
    return collection.yield_by_query(
        ApiResponses.load(spark, data_dir), IngestSettings(load_rules(spark, data_dir))
    )
