"""Entry points for the streaming jobs. Each replays a full input table in micro-batches and returns the result."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reeltide.functions.times import instant
from reeltide.gates.rules import load_rules
from reeltide.mart.build import build_mart
from reeltide.plans.warehouse import Warehouse, reading_layout
from reeltide.runtime.scratch import new_scratch_path
from reeltide.sources.catalog import Table, create_scratch_table
from reeltide.sources.dataset import REPORTING_TIME, load, filter_videos
from reeltide.streaming.feed import replay_table, replay_table_in_order
from reeltide.streaming.intake import NewDocuments, RelevantVideos
from reeltide.streaming.readings import HourlyActivity, LatestMetrics, ViewGains
from reeltide.streaming.recent import FreshRecords


def _create_snapshot_table(initial_df: DataFrame) -> Table:
    return create_scratch_table(
        initial_df.sparkSession, "readings", reading_layout(), initial_df
    )


def _key_by_video_id(df: DataFrame) -> DataFrame:
    return filter_videos(df).withColumnRenamed("external_id", "video_id")


def stream_ingest_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents from the lake, deduplicate them, and append those missing from the document table."""
    job = NewDocuments(
        spark,
        new_scratch_path(spark, "new-documents"),
        Warehouse(spark, data_dir).documents,
    )
    return job.catch_up(replay_table(spark, data_dir, "lake_objects"))


def stream_gate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the video stream to records that pass the relevance gates, and add their channel's subscriber count."""
    lookups = load(spark, data_dir, "channel_resources")
    job = RelevantVideos(
        spark,
        new_scratch_path(spark, "relevant-videos"),
        load_rules(spark, data_dir),
        lookups,
    )
    return job.catch_up(replay_table(spark, data_dir, "video_resources")).select(
        "fetch_id",
        "video_id",
        "detected_language",
        "category_name",
        "detected_topics",
        "subscriber_count",
    )


def stream_skip_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the video stream, dropping records whose video was stored or accepted in the previous seven days."""
    job = FreshRecords(
        spark,
        new_scratch_path(spark, "fresh-records"),
        load(spark, data_dir, "raw_content"),
    )
    deduped_df = job.catch_up(
        replay_table_in_order(
            spark, data_dir, "video_resources", ["fetched_at", "fetch_id"]
        )
    )
    return deduped_df.select(
        "fetch_id", "run_id", "video_id", "fetched_at", "snippet.title"
    )


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each item's latest counters from the stream of readings."""
    job = LatestMetrics(spark, new_scratch_path(spark, "latest-metrics"))
    return job.catch_up(replay_table(spark, data_dir, "raw_metrics_snapshots"))


def stream_view_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stream of readings and maintain each video's 24-hour and 48-hour view deltas."""
    snapshots = _create_snapshot_table(
        load(spark, data_dir, "raw_metrics_snapshots").limit(0)
    )
    job = ViewGains(spark, new_scratch_path(spark, "view-gains"), snapshots)
    return job.catch_up(replay_table(spark, data_dir, "raw_metrics_snapshots"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's readings, distinct items and null view counts per source and event-time hour."""
    job = HourlyActivity(spark, new_scratch_path(spark, "hourly-activity"))
    return job.catch_up(replay_table(spark, data_dir, "raw_metrics_snapshots"))


def stream_into_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Stream the lake and the last two days' readings into the warehouse, and rebuild the mart with view deltas."""
    warehouse = Warehouse(spark, data_dir)
    is_recent = col("fetched_at") >= instant(now - timedelta(days=2))
    snapshots = _create_snapshot_table(
        warehouse.input("raw_metrics_snapshots").filter(~is_recent)
    )
    ingest_job = NewDocuments(
        spark, new_scratch_path(spark, "new-documents"), warehouse.documents
    )
    deltas_job = ViewGains(spark, new_scratch_path(spark, "view-gains"), snapshots)
    ingested_df = ingest_job.catch_up(replay_table(spark, data_dir, "lake_objects"))
    deltas_df = deltas_job.catch_up(
        replay_table(spark, data_dir, "raw_metrics_snapshots", only=is_recent)
    )

    documents_df = warehouse.documents.read()
    return (
        build_mart(documents_df, now, warehouse.mart)
        .join(
            _key_by_video_id(documents_df).select("video_id", "fetched_at"), "video_id"
        )
        .join(
            _key_by_video_id(ingested_df).select("video_id", "object_key"),
            "video_id",
            "left",
        )
        .join(
            _key_by_video_id(snapshots.read()).groupBy("video_id").count(),
            "video_id",
            "left",
        )
        .join(
            deltas_df.withColumnRenamed("external_id", "video_id"), "video_id", "left"
        )
        .select(
            "video_id",
            col("object_key").isNotNull().alias("is_new"),
            "fetched_at",
            "title",
            "views_per_hour",
            "vph_pct_in_category",
            "is_trending",
            coalesce("count", lit(0)).alias("n_readings"),
            "delta_views_24h",
            "delta_views_48h",
        )
    )
