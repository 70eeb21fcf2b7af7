"""Helpers for the full video records returned by the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.functions.columns import ColumnLike
from reeltide.functions.text import is_non_empty
from reeltide.operators.ranking import latest_per_key
from reeltide.runtime.sizing import repartition_across_cores
from reeltide.sources.dataset import load


def load_for_text_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the video records, partitioned so that text processing uses all cores."""
    return repartition_across_cores(load(spark, data_dir, "video_resources"))


def get_record_channels(records: DataFrame) -> DataFrame:
    """Return the ``channel_id`` of every record."""
    return records.select(col("snippet.channelId").alias("channel_id"))


def get_latest_records(records: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return ``video_id`` and ``columns`` from each video's latest record, pruning other columns before the shuffle."""
    projected = records.filter(is_non_empty("video_id")).select(
        "video_id", "fetched_at", "fetch_id", *columns
    )
    return latest_per_key(projected, ["video_id"], ["fetched_at", "fetch_id"]).drop(
        "fetched_at", "fetch_id"
    )
