"""Predefined queries that apply the column functions to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reeltide.functions.keys import surrogate_key
from reeltide.functions.numbers import (
    histogram_bucket,
    safe_add,
    safe_divide,
    safe_subtract,
)
from reeltide.functions.text import slugify
from reeltide.sources.dataset import load


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key per video record, plus the legacy key that treats null as empty."""
    key_columns = ["run_id", "video_id", "snippet.channelId"]
    return load(spark, data_dir, "video_resources").select(
        "fetch_id",
        surrogate_key(key_columns).alias("record_key"),
        surrogate_key(key_columns, null_as="").alias("legacy_key"),
    )


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactions, passive views and likes per view for each snapshot, handling null and zero counts."""
    return load(spark, data_dir, "raw_metrics_snapshots").select(
        "id",
        safe_add(["like_count", "comment_count"]).alias("reactions"),
        safe_subtract(["view_count", "like_count", "comment_count"]).alias(
            "passive_views"
        ),
        safe_divide("like_count", "view_count").alias("likes_per_view"),
    )


def view_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per source in 20 equal-width view buckets from 1,000 to 101,000, plus underflow and overflow."""
    bucket = histogram_bucket("view_count", 1_000, 101_000, 20).alias("bucket")
    return (
        load(spark, data_dir, "raw_metrics_snapshots")
        .groupBy("source", bucket)
        .agg(
            count("*").alias("n_rows"),
            F.min("view_count").alias("min_views"),
            F.max("view_count").alias("max_views"),
        )
    )


def slugify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video record's title to a slug that is safe as a column or directory name."""
    return load(spark, data_dir, "video_resources").select(
        "fetch_id", slugify("snippet.title").alias("slug")
    )
