"""Video tag extraction and frequency counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lower,
    sort_array,
    transform,
    trim,
)

from reeltide.mart.staging import parse_video_documents
from reeltide.sources.dataset import filter_videos


def extract_tag_sets(raw_df: DataFrame) -> DataFrame:
    """Return each video's distinct ``tags``, lower-cased, trimmed and sorted."""
    normalized_tags = F.filter(
        transform("snippet.tags", lambda tag: trim(lower(tag))), lambda tag: tag != ""
    )
    videos_df = parse_video_documents(raw_df, "snippet struct<tags array<string>>")
    return videos_df.select(sort_array(array_distinct(normalized_tags)).alias("tags"))


def find_frequent_tags(raw_df: DataFrame, support_denominator: int = 100) -> DataFrame:
    """Return the tags used by at least ``1 / support_denominator`` of all videos, with their ``n_videos``.

    Counts are partially aggregated before the shuffle. That is cheap compared to parsing the documents, so exact
    counts are used instead of a sketch.
    """
    counts_df = (
        extract_tag_sets(raw_df)
        .select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("n_videos"))
    )
    return counts_df.filter(
        col("n_videos") * support_denominator
        >= filter_videos(raw_df).agg(count("*")).scalar()
    )
