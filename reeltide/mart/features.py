"""Per-video features: title keywords, publish hour and weekday, age and view velocity."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, length, lit, when

from reeltide.functions.columns import DerivedColumns
from reeltide.functions.text import has_term, empty_if_null
from reeltide.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_hour,
    utc_weekday,
)
from reeltide.mart.engagement import engagement_tier
from reeltide.mart.shorts import content_type, length_bucket
from reeltide.mart.trending import trending_reason

# Keywords for each title flag. Pronoun matching is case-sensitive; all other matching is case-insensitive.
PERSONAL_PRONOUNS = ("you", "your", "we", "our")
TITLE_KEYWORDS = {
    "has_emotional_words": (
        "best",
        "top",
        "ultimate",
        "amazing",
        "incredible",
        "unbelievable",
        "shocking",
        "crazy",
        "insane",
        "epic",
        "must-see",
    ),
    "has_negative_words": (
        "no",
        "never",
        "don't",
        "not",
        "nothing",
        "worst",
        "avoid",
        "stop",
        "fail",
        "mistake",
        "scam",
    ),
    "has_urgency_words": (
        "now",
        "today",
        "urgent",
        "before it's gone",
        "limited",
        "hurry",
        "soon",
        "instant",
    ),
    "has_clickbait_phrases": (
        "secret",
        "revealed",
        "you won't believe",
        "the truth about",
    ),
}
TITLE_SIGNALS = (
    "title_has_numbers",
    "has_question_mark",
    "has_personal_pronouns",
    *TITLE_KEYWORDS,
)

# Exclusive upper bound of each age bucket. Older videos and those with no publish time fall into the oldest bucket.
AGE_BUCKET_MAX_HOURS = {"0_24h": 24, "24_72h": 72, "3_7d": 168}
OLDEST_AGE_BUCKET = "7d_plus"

# Minimum age used to compute velocity, so a new video's first few views do not inflate its views per hour.
MIN_AGE_HOURS = 6.0


def _age_hours(published_at: Column, now: Column, at_least: float = 0.0) -> Column:
    return greatest(micros_between(published_at, now) / MICROS_PER_HOUR, lit(at_least))


def _age_bucket(published_at: Column, now: Column) -> Column:
    age_hours = micros_between(published_at, now) / MICROS_PER_HOUR
    buckets = (
        when(age_hours < max_hours, name)
        for name, max_hours in AGE_BUCKET_MAX_HOURS.items()
    )
    return coalesce(*buckets, lit(OLDEST_AGE_BUCKET))


def _views_per_hour(views: Column, published_at: Column, now: Column) -> Column:
    return views / _age_hours(published_at, now, MIN_AGE_HOURS)


def _per_thousand(amount: Column, subscribers: Column) -> Column:
    return when(subscribers > 0, amount / (subscribers / 1000))


_VELOCITY_FORMULAS = DerivedColumns(
    {
        "age_hours": (_age_hours, "published_at", "now"),
        "age_hours_capped": (
            partial(_age_hours, at_least=MIN_AGE_HOURS),
            "published_at",
            "now",
        ),
        "age_bucket": (_age_bucket, "published_at", "now"),
        "views_per_hour": (_views_per_hour, "view_count", "published_at", "now"),
    }
)

_FEATURE_FORMULAS = DerivedColumns(
    {
        "views_per_hour_per_1k_subs": (
            _per_thousand,
            "views_per_hour",
            "channel_subscriber_count",
        ),
        "hour_of_day": (utc_hour, "published_at"),
        "day_of_week": (utc_weekday, "published_at"),
        "content_type": (content_type, "is_short"),
        "content_length_bucket": (length_bucket, "duration_seconds"),
        "engagement_tier": (engagement_tier, "engagement_ratio_raw"),
        "title_len": (length, "title"),
        "title_has_numbers": (
            lambda title: empty_if_null(title).rlike("[0-9]"),
            "title",
        ),
        "has_question_mark": (
            lambda title: empty_if_null(title).rlike("[?!]"),
            "title",
        ),
        "has_personal_pronouns": (
            partial(has_term, terms=PERSONAL_PRONOUNS, ignore_case=False),
            "title",
        ),
        **{
            name: (partial(has_term, terms=terms), "title")
            for name, terms in TITLE_KEYWORDS.items()
        },
        "trending_reason": (
            trending_reason,
            "yt_trending_seen",
            "is_short",
            "view_count",
            "engagement_ratio_raw",
        ),
        "dt": (utc_date, "fetched_date"),
    }
)


def with_velocity(videos: DataFrame, now: Column) -> DataFrame:
    """Add each video's age bucket and views per hour as of ``now``."""
    return _VELOCITY_FORMULAS.add_to(
        videos.withColumn("now", now), ["age_bucket", "views_per_hour"]
    ).drop("now")


def required_feature_inputs(columns: Iterable[str]) -> list[str]:
    """Return the staging columns required to produce the given feature and staging columns."""
    return [
        name
        for name in _VELOCITY_FORMULAS.inputs_for(_FEATURE_FORMULAS.inputs_for(columns))
        if name != "now"
    ]


def compute_features(
    staged: DataFrame, now: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute and select ``columns``, which may be per-video features or existing columns of ``staged``."""
    enriched = _VELOCITY_FORMULAS.add_to(
        staged.withColumn("now", now), _FEATURE_FORMULAS.inputs_for(columns)
    )
    return _FEATURE_FORMULAS.add_to(enriched, columns).select(*columns)
