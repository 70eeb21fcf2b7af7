"""Substring search over the full titles and descriptions of stored videos."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lower

from reeltide.functions.columns import bind, nested_literal
from reeltide.functions.parsing import readable_time
from reeltide.functions.text import video_text
from reeltide.functions.times import instant
from reeltide.mart.staging import parse_video_documents
from reeltide.operators.ranking import top_per_group

# Two pages of 50 results each.
RESULTS_PER_QUERY = 100

_SEARCH_FIELDS_SCHEMA = """
    snippet struct<title string, description string, publishedAt string>,
    _filter_metadata struct<detected_language string>"""


def search(
    raw: DataFrame,
    queries: Iterable[str],
    language: str,
    published_from: datetime,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Return the latest ``limit`` videos in ``language`` containing each query, ignoring case. Queries share one scan."""
    terms = nested_literal(
        [query for query in dict.fromkeys(queries) if query], "array<string>"
    )
    eligible = (
        parse_video_documents(raw, _SEARCH_FIELDS_SCHEMA)
        .withColumn("published_at", readable_time("snippet.publishedAt"))
        .filter(col("_filter_metadata.detected_language") == language)
        .filter(col("published_at") >= instant(published_from))
    )
    matched_terms = bind(
        lower(video_text("snippet")),
        lambda text: F.filter(terms, lambda q: text.contains(lower(q))),
    )
    matches = eligible.select(
        explode(matched_terms).alias("query_text"),
        "video_id",
        "snippet.title",
        "published_at",
    )
    latest_matches = top_per_group(
        matches, ["query_text"], [desc("published_at"), "video_id"], limit, "result_no"
    )
    return latest_matches.select(
        "query_text", "result_no", "video_id", "title", "published_at"
    )
