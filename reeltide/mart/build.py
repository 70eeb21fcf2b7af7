"""Build the engagement mart and publish it as daily partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reeltide.functions.times import instant
from reeltide.mart import trending
from reeltide.mart.features import required_feature_inputs, compute_features
from reeltide.mart.staging import staged_videos, find_malformed_videos
from reeltide.operators.joins import bloom_filter_join
from reeltide.runtime.scratch import materialize
from reeltide.runtime.sizing import count_unless_tiny, get_rows_per_slice
from reeltide.sources.catalog import PartitionLayout, Table, scans_split_by_size
from reeltide.sources.dataset import VIDEO_SOURCE, filter_videos

MART_COLUMNS = """
    video_id title description channel_id channel_title published_at category_id default_audio_language tags
    topic_categories detected_topics detected_language category_name view_count like_count comment_count
    engagement_rate engagement_ratio_raw duration_seconds is_short days_since_published channel_subscriber_count
    yt_trending_seen title_len title_has_numbers hour_of_day day_of_week has_question_mark has_personal_pronouns
    has_emotional_words has_negative_words has_urgency_words has_clickbait_phrases content_type content_length_bucket
    engagement_tier age_hours age_hours_capped age_bucket views_per_hour views_per_hour_per_1k_subs
    vph_pct_in_category vph_pct_in_channel is_trending trending_reason
""".split()

# The table also stores the UTC fetch date, so publishing daily partitions needs no join back to the raw documents.
TABLE_COLUMNS = [*MART_COLUMNS, "dt"]
FEATURE_LAYOUT = PartitionLayout(["source", "dt"])

_RANKED_COLUMNS = (*trending.COHORTS, "is_trending")
_RANK_TABLE_COLUMNS = ("document_id", *_RANKED_COLUMNS)


def _pre_ranking_columns(columns: Sequence[str]) -> list[str]:
    """Return the requested per-video columns, plus the inputs of any requested rank or label columns."""
    required = [name for name in columns if name not in _RANKED_COLUMNS]
    if len(required) < len(columns):
        required += [
            *trending.RANKING_INPUTS,
            *(trending.LABEL_INPUTS if "is_trending" in columns else ()),
        ]
    return list(dict.fromkeys(required))


def required_staging_columns(columns: Sequence[str]) -> list[str]:
    """Return the staging columns that :func:`build_mart_from_staging` needs for the given mart columns."""
    return required_feature_inputs(_pre_ranking_columns([*columns, "document_id"]))


def _rank_and_label(
    staged: DataFrame, now: datetime, n_videos: int, columns: Sequence[str]
) -> DataFrame:
    ranked = trending.with_percentiles(
        compute_features(staged, instant(now), _pre_ranking_columns(columns)), n_videos
    )
    labelled = (
        ranked.withColumn("is_trending", trending.is_trending())
        if "is_trending" in columns
        else ranked
    )
    return labelled.select(*columns)


def _join_ranks(
    staged: DataFrame, ranks: DataFrame, now: datetime, columns: Sequence[str]
) -> DataFrame:
    videos = compute_features(
        staged, instant(now), _pre_ranking_columns([*columns, "document_id"])
    )
    return videos.join(ranks, "document_id").select(*columns)


def _should_rank_separately(
    df: DataFrame, n_videos: int, columns: Sequence[str]
) -> bool:
    return "description" in columns and n_videos > get_rows_per_slice(df.sparkSession)


def build_mart_from_staging(
    staged: DataFrame, now: datetime, n_videos: int, columns: Sequence[str]
) -> DataFrame:
    """Build the same rows as :func:`build_mart_rows` from at most ``n_videos`` staged videos.

    ``staged`` must contain the :func:`required_staging_columns`. For large inputs, text columns are excluded from the
    two ranking shuffles and the ranks are joined back. This scans ``staged`` twice, so materialize it first.
    """
    if set(columns).isdisjoint(_RANKED_COLUMNS):
        return compute_features(staged, instant(now), columns)
    if not _should_rank_separately(staged, n_videos, columns):
        return _rank_and_label(staged, now, n_videos, columns)
    return _join_ranks(
        staged,
        _rank_and_label(staged, now, n_videos, _RANK_TABLE_COLUMNS),
        now,
        columns,
    )


def build_mart_rows(
    raw: DataFrame,
    now: datetime,
    columns: Sequence[str] = MART_COLUMNS,
    only: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per stored video with the requested ``columns``, any subset of :data:`TABLE_COLUMNS`.

    ``only`` is a predicate on the raw documents, such as a fetch date filter. It filters the output, but ranks are
    still computed over the full cohorts. See :func:`staged_videos` for ``strict``.

    Payloads are parsed once, for only the required fields. There is no shuffle unless a column requires ranking.
    """
    staged = staged_videos(
        raw if only is None else raw.filter(only),
        now,
        required_staging_columns(columns),
        strict,
    )
    if set(columns).isdisjoint(_RANKED_COLUMNS):
        return compute_features(staged, instant(now), columns)
    n_videos = count_unless_tiny(filter_videos(raw))
    if only is not None:
        ranks = _rank_and_label(
            staged_videos(raw, now, required_staging_columns(_RANK_TABLE_COLUMNS)),
            now,
            n_videos,
            _RANK_TABLE_COLUMNS,
        )
        return _join_ranks(staged, ranks, now, columns)
    if _should_rank_separately(raw, n_videos, columns):
        staged = materialize(staged, "staged-videos")
    return build_mart_from_staging(staged, now, n_videos, columns)


def build_mart(
    raw: DataFrame,
    now: datetime,
    table: Table,
    strict: bool = False,
    quarantine: Table | None = None,
) -> DataFrame:
    """Overwrite the mart table and return its new contents. The old table is preserved until the write succeeds.

    A ``strict`` build fails on a malformed count or publish time. If a ``quarantine`` table is given, it is instead
    overwritten with the malformed documents, which are excluded from the mart and its cohorts.
    """
    with scans_split_by_size(raw.sparkSession):
        if quarantine is not None:
            raw = bloom_filter_join(
                raw,
                quarantine.replace(find_malformed_videos(raw)).select("id"),
                ["id"],
                "left_anti",
            )
        return table.replace(build_mart_rows(raw, now, TABLE_COLUMNS, strict=strict))


def publish_days(mart: DataFrame, feature_table: Table) -> None:
    """Write mart rows to a table with :data:`FEATURE_LAYOUT`, overwriting only the daily partitions in ``mart``."""
    feature_table.replace_partitions(mart.withColumn("source", lit(VIDEO_SOURCE)))
