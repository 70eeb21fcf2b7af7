"""Predefined queries that apply the general-purpose operators to the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from reeltide.functions.times import instant, utc_date
from reeltide.operators.ranking import deduplicate
from reeltide.operators.reshape import (
    empty_strings_as_null,
    group_by_first,
    pivot_cells,
    select_except,
    unpivot,
)
from reeltide.operators.union import union_by_name
from reeltide.operators.values import values_by_frequency
from reeltide.sources.dataset import REPORTING_TIME, load, load_with_merged_schema


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per item and UTC day, with all columns."""
    keys = ["external_id", "source", utc_date("fetched_at")]
    return deduplicate(
        load(spark, data_dir, "raw_metrics_snapshots"),
        keys,
        [desc("fetched_at"), desc("id")],
    )


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the item records from the API, the metric snapshots and the document table."""
    api_records = load(spark, data_dir, "video_resources").select(
        "run_id",
        col("video_id").alias("external_id"),
        "fetched_at",
        col("statistics.viewCount").alias("view_count"),
    )
    relations = {
        "api": api_records,
        "snapshots": load_with_merged_schema(spark, data_dir, "raw_metrics_snapshots"),
        "documents": load_with_merged_schema(spark, data_dir, "raw_content"),
    }
    return union_by_name(relations, exclude=["PAYLOAD", "Id"])


def pivot_audio_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's video records in each major audio language, and its distinct English videos."""
    language = col("snippet.defaultAudioLanguage")
    record_counts = pivot_cells(
        language, ["en", "en-US", "en-GB", "hi", "zxx", "ko"], prefix="lang_"
    )
    video_counts = pivot_cells(
        language,
        ["en"],
        aggregate=count_distinct,
        compare=lambda column, value: column.startswith(value),
        prefix="videos_",
        cell=col("video_id"),
        default=None,
    )
    by_channel = load(spark, data_dir, "video_resources").groupBy(
        col("snippet.channelId").alias("channel_id")
    )
    return by_channel.agg(*record_counts, *video_counts)


def unpivot_channel_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the descriptive fields of each channel lookup into rows of field name and string value."""
    return unpivot(
        load_with_merged_schema(spark, data_dir, "channel_resources"),
        keep=["lookup_id", "channel_id"],
        remove=["fetched_at", "uploads_playlist"],
        value_column="field_value",
    )


def column_values_by_frequency(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the 100 most frequent channels in the last week's API records."""
    in_last_week = col("fetched_at") >= instant(now - timedelta(days=7))
    top_channels = values_by_frequency(
        load(spark, data_dir, "video_resources"),
        "snippet.channelId",
        in_last_week,
        limit=100,
    )
    return top_channels.select(
        col("place").cast("int"), col("value").alias("channel_id"), "n_rows"
    )


def select_except_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API requests, grouped by every column that is not specific to a single attempt."""
    attempt_cols = [
        "PAGE_ID",
        "run_id",
        "Query_Rank",
        "requested_at",
        "received_at",
        "Body",
        "no_such_column",
    ]
    request_keys = select_except(
        load_with_merged_schema(spark, data_dir, "api_pages"),
        attempt_cols,
        prefix="req_",
        suffix="_key",
    )
    return group_by_first(request_keys, len(request_keys.columns)).agg(
        count("*").alias("n_rows")
    )


def blanks_to_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel lookups with empty strings replaced by null."""
    return empty_strings_as_null(
        load_with_merged_schema(spark, data_dir, "channel_resources")
    )
