"""Predefined channel queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.channels.history import ChannelHistory
from reeltide.channels.lookups import channel_stats, with_channel_stats
from reeltide.channels.travel import distances_between_recordings
from reeltide.channels.watchlist import resolve_handles, get_latest_uploads
from reeltide.functions.times import instant
from reeltide.runtime.scratch import new_scratch_path
from reeltide.sources.dataset import REPORTING_TIME, load


def attach_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming video record with its channel's current subscriber and video counts."""
    records_df = load(spark, data_dir, "video_resources")
    keys_df = records_df.select(
        "fetch_id", "video_id", col("snippet.channelId").alias("channel_id")
    )
    return with_channel_stats(
        keys_df, channel_stats(load(spark, data_dir, "channel_resources")), "fetch_id"
    )


def resolve_channel_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve watchlist handles to channels. Unmatched handles are kept so that the watchlist can be corrected."""
    return resolve_handles(
        load(spark, data_dir, "channel_watchlist"),
        load(spark, data_dir, "channel_resources"),
    )


def competitor_upload_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 uploads for each channel on the watchlist."""
    return get_latest_uploads(
        resolve_channel_handles(spark, data_dir),
        load(spark, data_dir, "video_resources"),
    )


def channel_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel history in two batches: the last 14 days, then all older lookups as a late backfill."""
    lookups_df = load(spark, data_dir, "channel_resources")
    is_recent = col("fetched_at") >= instant(REPORTING_TIME - timedelta(days=14))
    history = ChannelHistory(spark, new_scratch_path(spark, "channel-history"))
    history.merge(lookups_df.filter(is_recent))
    history.merge(lookups_df.filter(~is_recent))
    return history.read()


def recording_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in miles and kilometres between each channel's consecutive recording locations."""
    return distances_between_recordings(load(spark, data_dir, "video_resources"))
