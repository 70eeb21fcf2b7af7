"""Input tables. Each is a Parquet file or directory named ``<table>.parquet`` in a single data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

VIDEO_SOURCE = "youtube"

# Default as-of time for the built-in queries.
REPORTING_TIME = datetime(2024, 1, 31, tzinfo=UTC)

SNIPPET_SCHEMA = """struct<
    title string, description string, localized struct<title string, description string>, channelId string,
    channelTitle string, publishedAt string, categoryId string, defaultAudioLanguage string, tags array<string>>"""
STATISTICS_SCHEMA = "struct<viewCount string, likeCount string, commentCount string>"

SCHEMAS = {
    "raw_content": "id bigint, source string, external_id string, fetched_at timestamp, payload string",
    "raw_metrics_snapshots": """
        id bigint, source string, external_id string, fetched_at timestamp,
        view_count bigint, like_count bigint, comment_count bigint""",
    "lake_objects": "object_key string, last_modified timestamp, body string",
    "api_pages": """
        page_id bigint, run_id bigint, program string, query_rank int, query_text string, page_no int,
        requested_at timestamp, received_at timestamp, http_status int, body string""",
    "api_requests": """
        request_id bigint, call_id bigint, run_id bigint, job string, program string, query_rank int, endpoint string,
        id_count int, requested_at timestamp, received_at timestamp, http_status int""",
    "video_resources": f"""
        fetch_id bigint, run_id bigint, video_id string, fetched_at timestamp,
        snippet {SNIPPET_SCHEMA}, statistics {STATISTICS_SCHEMA}, content_details struct<duration string>,
        topic_details struct<topicCategories array<string>>,
        recording_details struct<latitude double, longitude double>""",
    "channel_resources": """
        lookup_id bigint, channel_id string, fetched_at timestamp, handle string, title string, country string,
        subscriber_count string, video_count string, hidden_subscriber_count boolean, uploads_playlist string""",
    "channel_watchlist": "channel_handle string, channel_name string, description string",
    "video_annotations": "video_id string, annotated_at timestamp, text_language string, topic string",
    "video_categories": "category_id string, category_name string",
    "topic_keywords": "topic string, topic_rank int, keywords array<string>",
    "gate_lists": "list_name string, entry string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_with_merged_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schemas of all its files merged, for jobs that depend on the actual schema."""
    return spark.read.option("mergeSchema", True).parquet(
        table_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def filter_videos(df: DataFrame) -> DataFrame:
    """Filter documents or metric snapshots to videos, excluding posts from other sources."""
    return df.filter(col("source") == VIDEO_SOURCE)
