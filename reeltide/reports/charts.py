"""Track video rankings in each region's most-popular chart over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    upper,
)

from reeltide.operators.windows import SlicedWindow, materialize_if_large
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import count_unless_tiny
from reeltide.sources.pages import (
    DEFAULT_PAGE_LIMIT,
    LISTING_KEY,
    extract_listed_videos,
)

_CHART_PROGRAM = "trending"


def chart_polls(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Return one row per non-empty chart listing, with its ``region``, ordered ``videos`` and poll number.

    ``poll_no`` numbers a region's polls chronologically, and ``next_poll_at`` is the timestamp of the next poll.
    """
    appearances = sort_array(collect_list(struct("page_no", "item_no", "video_id")))
    videos_by_listing = extract_listed_videos(
        pages, page_limit, [_CHART_PROGRAM]
    ).groupBy(*LISTING_KEY)
    pages_by_listing = pages.filter(col("program") == _CHART_PROGRAM).groupBy(
        *LISTING_KEY
    )
    region = upper(min_by("query_text", "page_id"))
    polled_at = F.min("requested_at")
    polls = videos_by_listing.agg(
        array_distinct(appearances["video_id"]).alias("videos")
    ).join(
        pages_by_listing.agg(region.alias("region"), polled_at.alias("polled_at")),
        list(LISTING_KEY),
    )
    polls = materialize(polls, "chart-polls")
    window = SlicedWindow(polls, ["region"], ["polled_at", "run_id", "query_rank"])
    numbered = window.following(
        window.rank(polls, "run_id", "poll_no"), "polled_at", "next_poll_at"
    )
    return numbered.select("region", "poll_no", "polled_at", "next_poll_at", "videos")


def compute_chart_streaks(
    pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT
) -> DataFrame:
    """Return one row per streak of consecutive polls listing a video in a region. Failed polls do not break a streak.

    This is a gaps-and-islands grouping: polls in one streak have the same number of earlier polls without the video.
    That number comes from an exact sliced rank, which avoids skew from heavily polled regions and long-charting videos.
    """
    polls = materialize(chart_polls(pages, page_limit), "numbered-polls")
    entries = polls.select("*", posexplode("videos").alias("above", "video_id"))
    video_key = ["region", "video_id"]
    n_entries = count_unless_tiny(entries)
    ranked = SlicedWindow(entries, video_key, ["poll_no"], n_entries).rank(
        entries.drop("videos"), "poll_no"
    )
    streaks = ranked.groupBy(
        *video_key, (col("poll_no") - col("n_below")).alias("n_missed")
    ).agg(
        F.min("polled_at").alias("entered_at"),
        F.max("polled_at").alias("last_seen_at"),
        max_by("next_poll_at", "poll_no").alias("left_at"),
        count("*").alias("n_polls"),
        (F.min("above") + 1).alias("best_place"),
    )
    streaks = materialize_if_large(streaks, n_entries)
    numbered = SlicedWindow(streaks, video_key, ["n_missed"], n_entries).rank(
        streaks, "n_missed"
    )
    return numbered.select(
        *video_key,
        (col("n_below") + 1).cast("int").alias("stay_no"),
        *streaks.columns[3:],
    )
