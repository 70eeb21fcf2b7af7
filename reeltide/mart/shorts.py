"""Classify videos as short-form or regular."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, coalesce, length, lit, lower, when

from reeltide.functions.columns import bind
from reeltide.functions.text import literal_alternation_regex

# Tags and title markers that explicitly identify a short, and thresholds for the title and duration heuristics.
SHORTS_TAGS = ["shorts", "shortsfeed", "youtubeshorts", "shortsvideo"]
SHORTS_TITLE_MARKERS = ("#shorts", "| shorts")
SHORT_TITLE_LENGTH = 50
SHORTS_SECONDS = 60

# Exclusive upper bound of each length bucket. Longer videos fall into "very_long".
LENGTH_BUCKET_MAX_SECONDS = {"short": 60, "medium": 300, "long": 900}


def is_short(title: Column, tags: Column, duration_seconds: Column) -> Column:
    """Return whether a video is tagged or titled as a short, or is under a minute long. Never null."""

    def has_shorts_title(lower_title: Column) -> Column:
        has_marker = lower_title.rlike(literal_alternation_regex(SHORTS_TITLE_MARKERS))
        return lower_title.contains("shorts") & (
            has_marker | (length(title) <= SHORT_TITLE_LENGTH)
        )

    has_tag = arrays_overlap(tags, lit(SHORTS_TAGS))
    return (
        has_tag
        | (duration_seconds < SHORTS_SECONDS)
        | bind(lower(title), has_shorts_title)
    ).eqNullSafe(True)


def content_type(short: Column) -> Column:
    """Return ``shorts`` for short-form videos and ``regular`` otherwise."""
    return when(short, "shorts").otherwise("regular")


def length_bucket(duration_seconds: Column) -> Column:
    """Bucket a duration as ``short``, ``medium``, ``long`` or ``very_long``, or ``unknown`` if it is null."""
    buckets = (
        when(duration_seconds < max_seconds, name)
        for name, max_seconds in LENGTH_BUCKET_MAX_SECONDS.items()
    )
    return when(duration_seconds.isNull(), "unknown").otherwise(
        coalesce(*buckets, lit("very_long"))
    )
