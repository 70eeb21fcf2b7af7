"""Extract the videos found by each ingest run from the landed list responses of the video API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    count,
    forall,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from reeltide.functions.parsing import extract_video_id, with_json_object
from reeltide.functions.text import is_non_empty

# Video discovery programs, in order of attribution priority.
PROGRAMS = ("keywords", "competitors", "trending")
DEFAULT_PAGE_LIMIT = 2

LISTING_KEY = ("run_id", "program", "query_rank")
_PAGE_SCHEMA = "items array<variant>, nextPageToken string"


def _extract_video_id(item: Column) -> Column:
    return (
        when(
            col("program") == "keywords",
            try_variant_get(item, "$.id.videoId", "string"),
        )
        .when(
            col("program") == "competitors",
            try_variant_get(item, "$.contentDetails.videoId", "string"),
        )
        .otherwise(extract_video_id(try_variant_get(item, "$.id", "variant")))
    )


def extract_listed_videos(
    pages: DataFrame,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    programs: Sequence[str] = PROGRAMS,
) -> DataFrame:
    """Extract the video IDs from each listing's reachable pages, with their page number and position on the page.

    For retried pages, only the last attempt is used. Pagination continues while a page has items and a next-page
    token, stopping at ``page_limit`` or a missing page. A listing that reaches a failed page is incomplete and
    produces no rows.

    Bodies are reduced to their IDs before the only shuffle, which carries at most ``page_limit`` pages per listing.
    """
    unknown_programs = set(programs) - set(PROGRAMS)
    if unknown_programs or page_limit < 1:
        raise ValueError(
            f"need a page limit of at least 1 and programs among {PROGRAMS}"
        )
    selected_pages = pages.filter(
        col("page_no").between(1, page_limit) & col("program").isin(*programs)
    )
    page = struct(
        (col("http_status").eqNullSafe(200) & col("doc").isNotNull()).alias(
            "succeeded"
        ),
        ((size("doc.items") > 0) & is_non_empty("doc.nextPageToken")).alias(
            "continues"
        ),
        transform("doc.items", _extract_video_id).alias("video_ids"),
    )
    last_attempts = [
        max_by(page, when(col("page_no") == i + 1, col("page_id")))
        for i in range(page_limit)
    ]
    parsed = with_json_object(selected_pages, "body", _PAGE_SCHEMA)
    listings = parsed.groupBy(*LISTING_KEY).agg(array(*last_attempts).alias("pages"))

    is_last_page = transform(
        "pages",
        lambda entry, i: (i == page_limit - 1) | ~entry["continues"].eqNullSafe(True),
    )
    reachable_pages = array_compact(
        F.slice("pages", 1, array_position(is_last_page, True).cast("int"))
    )
    return (
        listings.filter(forall(reachable_pages, lambda entry: entry["succeeded"]))
        .select(*LISTING_KEY, posexplode(reachable_pages).alias("page_index", "page"))
        .select(
            *LISTING_KEY,
            "page_index",
            posexplode("page.video_ids").alias("item_index", "video_id"),
        )
        .filter(is_non_empty("video_id"))
        .select(
            *LISTING_KEY,
            (col("page_index") + 1).alias("page_no"),
            (col("item_index") + 1).alias("item_no"),
            "video_id",
        )
    )


def get_listing_queries(pages: DataFrame) -> DataFrame:
    """Return each listing with the ``query_text`` of its first request."""
    return pages.groupBy(*LISTING_KEY).agg(
        min_by("query_text", "page_id").alias("query_text")
    )


def deduplicate_listed_videos(listed_videos: DataFrame) -> DataFrame:
    """Deduplicate videos per run, attributing each to the first program, query, page and position that listed it.

    ``trending_seen`` is true if the video appeared on the trending chart, even when attributed to another program.
    """
    priority = array_position(lit(list(PROGRAMS)), col("program")).alias("priority")
    return (
        listed_videos.groupBy("video_id", "run_id")
        .agg(
            F.min(
                struct(priority, "query_rank", "page_no", "item_no", "program")
            ).alias("first"),
            count("*").alias("sightings"),
            bool_or(col("program") == "trending").alias("trending_seen"),
        )
        .select(
            "run_id",
            "video_id",
            "first.program",
            "first.query_rank",
            "first.page_no",
            "first.item_no",
            "sightings",
            "trending_seen",
        )
    )
