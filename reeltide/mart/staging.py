"""Staging view that parses each raw video document into one typed row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, substring

from reeltide.functions.columns import DerivedColumns, as_column
from reeltide.functions.parsing import (
    duration_seconds,
    integer_text,
    readable_time,
    with_json_object,
)
from reeltide.functions.text import is_english_audio
from reeltide.functions.times import instant, utc_midnight, whole_days_between
from reeltide.mart.engagement import engagement_rate, engagement_ratio
from reeltide.mart.shorts import is_short
from reeltide.mart.strict import STRICT_FIELDS, validation_errors, assert_valid_document
from reeltide.sources.dataset import filter_videos

STAGING_VIEW = "staged_videos"
DESCRIPTION_PREVIEW_LENGTH = 1000

# All other payload fields are declared as strings. Counts arrive as JSON strings or numbers and are cast afterwards.
_FIELD_TYPES = {
    "tags": "array<string>",
    "topicCategories": "array<string>",
    "detected_topics": "array<string>",
    "hiddenSubscriberCount": "boolean",
    "youtube_trending": "boolean",
}

STAGING_COLUMNS = """
    video_id title description channel_id channel_title published_at category_id default_audio_language
    audio_language_is_english view_count like_count comment_count duration_seconds is_short tags detected_topics
    detected_language category_name topic_categories engagement_ratio_raw engagement_rate fetched_date
    days_since_published channel_subscriber_count channel_hidden_subscribers channel_video_count yt_trending_seen
""".split()


def parse_video_documents(
    raw: DataFrame, schema: str, strict: bool = False
) -> DataFrame:
    """Return each video's ``document_id``, ``video_id``, ``fetched_at`` and the payload fields in ``schema``."""
    parsed = with_json_object(filter_videos(raw), "payload", schema)
    validated = parsed.filter(assert_valid_document()) if strict else parsed
    renamed = validated.withColumnsRenamed(
        {"id": "document_id", "external_id": "video_id"}
    )
    return renamed.select("document_id", "video_id", "fetched_at", "doc.*")


def _count(text: Column) -> Column:
    return coalesce(integer_text(text), lit(0))


def parse_count(field: str) -> Column:
    """Parse a count from the payload's ``statistics``, defaulting to 0 if it is missing or malformed."""
    return _count(col(f"statistics.{field}"))


def _array_or_empty(field: Column) -> Column:
    return coalesce(field, array())


def _preview(*descriptions: Column) -> Column:
    return substring(coalesce(*descriptions, lit("")), 1, DESCRIPTION_PREVIEW_LENGTH)


_EXTRACTED_FORMULAS = DerivedColumns(
    {
        "title": (coalesce, "snippet.localized.title", "snippet.title"),
        "description": (
            _preview,
            "snippet.localized.description",
            "snippet.description",
        ),
        "channel_id": (as_column, "snippet.channelId"),
        "channel_title": (as_column, "snippet.channelTitle"),
        "published_at": (readable_time, "snippet.publishedAt"),
        "category_id": (as_column, "snippet.categoryId"),
        "default_audio_language": (as_column, "snippet.defaultAudioLanguage"),
        "tags": (_array_or_empty, "snippet.tags"),
        "view_count": (_count, "statistics.viewCount"),
        "like_count": (_count, "statistics.likeCount"),
        "comment_count": (_count, "statistics.commentCount"),
        "duration_seconds": (duration_seconds, "contentDetails.duration"),
        "topic_categories": (_array_or_empty, "topicDetails.topicCategories"),
        "detected_language": (as_column, "_filter_metadata.detected_language"),
        "category_name": (as_column, "_filter_metadata.category_name"),
        "detected_topics": (_array_or_empty, "_filter_metadata.detected_topics"),
        "channel_subscriber_count": (integer_text, "_channel_metadata.subscriberCount"),
        "channel_video_count": (integer_text, "_channel_metadata.videoCount"),
        "channel_hidden_subscribers": (
            as_column,
            "_channel_metadata.hiddenSubscriberCount",
        ),
        "yt_trending_seen": (
            lambda flag: coalesce(flag, lit(False)),
            "_source_flags.youtube_trending",
        ),
    }
)

_DERIVED_FORMULAS = DerivedColumns(
    {
        "audio_language_is_english": (
            partial(is_english_audio, empty_is_english=False),
            "default_audio_language",
        ),
        "is_short": (is_short, "title", "tags", "duration_seconds"),
        "engagement_ratio_raw": (
            engagement_ratio,
            "view_count",
            "like_count",
            "comment_count",
        ),
        "engagement_rate": (
            engagement_rate,
            "view_count",
            "like_count",
            "comment_count",
        ),
        "fetched_date": (utc_midnight, "fetched_at"),
        "days_since_published": (whole_days_between, "published_at", "now"),
    }
)


def _schema_for_paths(paths: Iterable[list[str]]) -> str:
    """Build a DDL schema string containing only the fields at the given paths."""
    fields = []
    for name, group in groupby(sorted(paths), key=lambda path: path[0]):
        subpaths = [path[1:] for path in group if path[1:]]
        fields.append(
            f"{name} struct<{_schema_for_paths(subpaths)}>"
            if subpaths
            else f"{name} {_FIELD_TYPES.get(name, 'string')}"
        )
    return ", ".join(fields)


def payload_fields(columns: Sequence[str], strict: bool = False) -> str:
    """Return the payload schema required for the given staging columns, plus the validated fields if ``strict``."""
    paths = [
        *_EXTRACTED_FORMULAS.inputs_for(_DERIVED_FORMULAS.inputs_for(columns)),
        *(STRICT_FIELDS if strict else ()),
    ]
    return (
        _schema_for_paths(path.split(".") for path in paths if "." in path)
        or "id string"
    )


def staged_videos(
    raw: DataFrame,
    now: datetime,
    columns: Sequence[str] = STAGING_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Flatten the video documents into ``columns``: any staging column, ``document_id`` or ``fetched_at``.

    Only the required payload fields are parsed, and a malformed field does not affect the others. With ``strict``,
    any document that :func:`find_malformed_videos` would flag fails the query, regardless of the requested columns.
    """
    documents = parse_video_documents(
        raw, payload_fields(columns, strict), strict
    ).withColumn("now", instant(now))
    return _DERIVED_FORMULAS.add_to(
        _EXTRACTED_FORMULAS.add_to(documents, _DERIVED_FORMULAS.inputs_for(columns)),
        columns,
    ).select(*columns)


def find_malformed_videos(raw: DataFrame) -> DataFrame:
    """Return raw video documents with a malformed count, publish time or payload, adding a ``bad_fields`` column."""
    parsed = with_json_object(
        filter_videos(raw), "payload", payload_fields([], strict=True)
    )
    return parsed.select(
        *raw.columns, validation_errors()["field"].alias("bad_fields")
    ).filter(size("bad_fields") > 0)


def create_staging_view(
    raw: DataFrame, now: datetime, name: str = STAGING_VIEW
) -> DataFrame:
    """Register the result of :func:`staged_videos` as a temp view and return it."""
    staged = staged_videos(raw, now)
    staged.createOrReplaceTempView(name)
    return staged
