"""Independent DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

from collections.abc import Callable

from reeltide.functions.sql import (
    day,
    valid_json_object_sql,
    integer,
    utc_day_start_sql,
    time,
)

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

_RATIO = "CASE WHEN view_count > 0 THEN (like_count::DOUBLE + comment_count) / view_count ELSE 0 END"
_HUNDREDTHS = "(abs(like_count::HUGEINT + comment_count) * 20000 + view_count) // (2 * view_count::HUGEINT)"
_RATE = f"""
    CAST(CASE WHEN view_count > 0 THEN sign({_RATIO}) * ({_HUNDREDTHS})::DECIMAL(26, 0) * 0.01 ELSE 0 END
         AS DECIMAL(24, 2))"""
_TRENDING = """
    (vph_pct_in_category >= 0.90 OR vph_pct_in_channel >= 0.95) AND engagement_ratio_raw >= 0.01
    AND view_count >= if(is_short, 1000, 3000)
    AND views_per_hour >= if(is_short, [1000, 500, 200, 100], [200, 100, 50, 25])[
        list_position(['0_24h', '24_72h', '3_7d', '7d_plus'], age_bucket)]"""


def _string_array_sql(path: str) -> str:
    return f"coalesce(json_extract_string(doc, '$.{path}[*]'), [])"


def _title_match_sql(terms: str, flags: str = "i") -> str:
    return rf"coalesce(regexp_matches(title, '(^|[^\pL\p{{Nd}}_])({terms})($|[^\pL\p{{Nd}}_])', '{flags}'), false)"


def _velocity_sql(now: str) -> str:
    hours = f"(epoch_us({now}) - epoch_us(published_at)) / 3600000000"
    return f"""
    greatest({hours}, 0) AS age_hours, greatest({hours}, 6) AS age_hours_capped,
    CASE WHEN published_at IS NULL OR age_hours >= 168 THEN '7d_plus' WHEN age_hours >= 72 THEN '3_7d'
         WHEN age_hours >= 24 THEN '24_72h' ELSE '0_24h' END AS age_bucket,
    view_count / age_hours_capped AS views_per_hour"""


def staging(raw: str = "raw_content", now: str = NOW) -> str:
    """Return the staging view SQL for the given raw document table."""
    return rf"""
SELECT external_id AS video_id,
       coalesce(doc ->> '$.snippet.localized.title', doc ->> '$.snippet.title') AS title,
       coalesce(doc ->> '$.snippet.localized.description', doc ->> '$.snippet.description', '')[:1000] AS description,
       doc ->> '$.snippet.channelId' AS channel_id,
       doc ->> '$.snippet.channelTitle' AS channel_title,
       {time("doc ->> '$.snippet.publishedAt'")} AS published_at,
       doc ->> '$.snippet.categoryId' AS category_id,
       doc ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
       coalesce(regexp_matches(lower(default_audio_language), '^(en|zxx$)'), true) AS audio_language_is_english,
       coalesce({integer("doc ->> '$.statistics.viewCount'")}, 0) AS view_count,
       coalesce({integer("doc ->> '$.statistics.likeCount'")}, 0) AS like_count,
       coalesce({integer("doc ->> '$.statistics.commentCount'")}, 0) AS comment_count,
       TRY_CAST(('0' || clock.h)::DOUBLE * 3600 + ('0' || clock.m)::DOUBLE * 60 + ('0' || clock.s)::DOUBLE AS INTEGER)
           AS duration_seconds,
       coalesce(list_has_any({_string_array_sql("snippet.tags")}, ['shorts', 'shortsfeed', 'youtubeshorts', 'shortsvideo'])
                OR regexp_matches(lower(title), if(length(title) <= 50, 'shorts', '(#|\| )shorts'))
                OR duration_seconds < 60, false) AS is_short,
       {_string_array_sql("snippet.tags")} AS tags,
       {_string_array_sql("_filter_metadata.detected_topics")} AS detected_topics,
       doc ->> '$._filter_metadata.detected_language' AS detected_language,
       doc ->> '$._filter_metadata.category_name' AS category_name,
       {_string_array_sql("topicDetails.topicCategories")} AS topic_categories,
       {_RATIO} AS engagement_ratio_raw,
       {_RATE} AS engagement_rate,
       {utc_day_start_sql("fetched_at")} AS fetched_date,
       CAST((epoch_us({now}) - epoch_us(published_at)) // 86400000000 AS INTEGER) AS days_since_published,
       {integer("doc ->> '$._channel_metadata.subscriberCount'")} AS channel_subscriber_count,
       CASE WHEN json_type(doc, '$._channel_metadata.hiddenSubscriberCount') = 'BOOLEAN'
            THEN (doc ->> '$._channel_metadata.hiddenSubscriberCount') = 'true' END AS channel_hidden_subscribers,
       {integer("doc ->> '$._channel_metadata.videoCount'")} AS channel_video_count,
       coalesce(json_extract(doc, '$._source_flags.youtube_trending') = 'true', false) AS yt_trending_seen
FROM (
    SELECT *, {valid_json_object_sql("payload")} AS doc,
           regexp_extract(doc ->> '$.contentDetails.duration', 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', ['h', 'm', 's'])
               AS clock
    FROM {raw} WHERE source = 'youtube')
"""


def mart(raw: str = "raw_content", now: str = NOW) -> str:
    """Return the engagement mart SQL for the given raw document table."""
    return f"""
SELECT *,
       percent_rank() OVER (PARTITION BY category_id, age_bucket ORDER BY views_per_hour) AS vph_pct_in_category,
       percent_rank() OVER (PARTITION BY channel_id, age_bucket ORDER BY views_per_hour) AS vph_pct_in_channel,
       {_TRENDING} AS is_trending,
       CASE WHEN yt_trending_seen THEN 'yt_most_popular'
            WHEN engagement_ratio_raw < if(is_short, 0.005, 0.01) THEN content_type || '_low_engagement'
            WHEN view_count < if(is_short, 1000, 3000) THEN content_type || '_low_views'
            ELSE 'velocity_percentile' END AS trending_reason
FROM (
    SELECT video_id, title, description, channel_id, channel_title, published_at, category_id, default_audio_language,
           tags, topic_categories, detected_topics, detected_language, category_name, view_count, like_count,
           comment_count, engagement_rate, engagement_ratio_raw, duration_seconds, is_short, days_since_published,
           channel_subscriber_count, yt_trending_seen,
           length(title)::INTEGER AS title_len,
           coalesce(title GLOB '*[0-9]*', false) AS title_has_numbers,
           hour(timezone('UTC', published_at))::INTEGER AS hour_of_day,
           dayofweek(timezone('UTC', published_at))::INTEGER AS day_of_week,
           coalesce(contains(title, '?') OR contains(title, '!'), false) AS has_question_mark,
           {_title_match_sql("you|your|we|our", flags="c")} AS has_personal_pronouns,
           {_title_match_sql("best|top|ultimate|amazing|incredible|unbelievable|shocking|crazy|insane|epic|must-see")}
               AS has_emotional_words,
           {_title_match_sql("no|never|don''t|not|nothing|worst|avoid|stop|fail|mistake|scam")} AS has_negative_words,
           {_title_match_sql("now|today|urgent|before it''s gone|limited|hurry|soon|instant")} AS has_urgency_words,
           {_title_match_sql("secret|revealed|you won''t believe|the truth about")} AS has_clickbait_phrases,
           if(is_short, 'shorts', 'regular') AS content_type,
           CASE WHEN duration_seconds < 60 THEN 'short' WHEN duration_seconds < 300 THEN 'medium'
                WHEN duration_seconds < 900 THEN 'long' WHEN duration_seconds >= 900 THEN 'very_long'
                ELSE 'unknown' END AS content_length_bucket,
           CASE WHEN engagement_ratio_raw >= 0.10 THEN 'high' WHEN engagement_ratio_raw >= 0.05 THEN 'medium'
                WHEN engagement_ratio_raw >= 0.01 THEN 'low' ELSE 'very_low' END AS engagement_tier,
           {_velocity_sql(now)},
           CASE WHEN channel_subscriber_count > 0 THEN views_per_hour / (channel_subscriber_count / 1000) END
               AS views_per_hour_per_1k_subs
    FROM ({staging(raw, now)}))
"""


STAGE_VIDEOS = staging()

BUILD_ENGAGEMENT_MART = mart()

ENGAGEMENT_METRICS = f"""
SELECT video_id, view_count, like_count, comment_count, engagement_ratio_raw, engagement_rate, engagement_tier
FROM ({BUILD_ENGAGEMENT_MART})
"""

DETECT_SHORTS = f"""
SELECT video_id, duration_seconds, is_short, content_type, content_length_bucket FROM ({BUILD_ENGAGEMENT_MART})
"""

TITLE_FEATURES = f"""
SELECT video_id, title_len, title_has_numbers, has_question_mark, has_personal_pronouns, has_emotional_words,
       has_negative_words, has_urgency_words, has_clickbait_phrases
FROM ({BUILD_ENGAGEMENT_MART})
"""

AGE_VELOCITY = f"""
SELECT video_id, hour_of_day, day_of_week, age_hours, age_hours_capped, age_bucket, views_per_hour,
       views_per_hour_per_1k_subs
FROM ({BUILD_ENGAGEMENT_MART})
"""

COHORT_PERCENTILES = f"""
SELECT video_id, category_id, channel_id, age_bucket, views_per_hour, vph_pct_in_category, vph_pct_in_channel
FROM ({BUILD_ENGAGEMENT_MART})
"""

TRENDING_LABELS = (
    f"SELECT video_id, is_trending, trending_reason FROM ({BUILD_ENGAGEMENT_MART})"
)

TRENDING_HISTORY = f"""
WITH moments AS (
    SELECT {NOW} - to_hours(24 * days_back) AS as_of FROM range(30) AS days(days_back)
), videos AS (
    SELECT as_of, staged.*
    FROM ({STAGE_VIDEOS}) AS staged
    JOIN raw_content AS raw ON raw.source = 'youtube' AND raw.external_id = video_id
    JOIN moments ON raw.fetched_at <= as_of
), known AS (
    SELECT as_of, video_id, category_id, channel_id, published_at, is_short,
           coalesce(r.view_count, v.view_count) AS view_count,
           if(r.id IS NULL, v.like_count, coalesce(r.like_count, 0)) AS like_count,
           if(r.id IS NULL, v.comment_count, coalesce(r.comment_count, 0)) AS comment_count
    FROM videos AS v
    LEFT JOIN (SELECT * FROM raw_metrics_snapshots WHERE source = 'youtube' AND view_count IS NOT NULL) AS r
      ON r.external_id = video_id AND r.fetched_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, video_id ORDER BY r.fetched_at DESC, r.id DESC) = 1
)
SELECT as_of, video_id, view_count, age_bucket, views_per_hour,
       percent_rank() OVER (PARTITION BY as_of, category_id, age_bucket ORDER BY views_per_hour) AS vph_pct_in_category,
       percent_rank() OVER (PARTITION BY as_of, channel_id, age_bucket ORDER BY views_per_hour) AS vph_pct_in_channel,
       {_TRENDING} AS is_trending
FROM (SELECT *, {_RATIO} AS engagement_ratio_raw, {_velocity_sql("as_of")} FROM known)
"""

TRENDING_BACKTEST = f"""
WITH history AS (
    SELECT *, EXISTS (
        FROM raw_metrics_snapshots AS r
        WHERE source = 'youtube' AND external_id = h.video_id AND r.view_count IS NOT NULL
          AND fetched_at > h.as_of - to_hours(24) AND fetched_at <= h.as_of) AS fresh
    FROM ({TRENDING_HISTORY}) AS h
), outcomes AS (
    SELECT a.*, b.is_trending AS trending_next, if(a.fresh AND b.fresh, b.view_count - a.view_count, NULL) AS gain
    FROM history AS a JOIN history AS b ON a.video_id = b.video_id AND b.as_of = a.as_of + to_hours(24)
)
SELECT as_of, age_bucket, is_trending, count(*) AS n_videos, count(*) FILTER (trending_next) AS n_trending_next,
       count(gain) AS n_measured, coalesce(sum(gain), 0)::BIGINT AS total_gain, median(gain) AS median_gain
FROM outcomes GROUP BY ALL
"""

PUBLISH_FEATURE_DAYS = f"""
WITH days AS (
    SELECT external_id AS video_id, {day("fetched_at")} AS dt, dt = max(dt) OVER () AS rebuilt
    FROM raw_content WHERE source = 'youtube'
), builds AS (
    SELECT *, false AS rebuilt FROM ({BUILD_ENGAGEMENT_MART})
    UNION ALL
    SELECT *, true FROM ({mart(now="TIMESTAMPTZ '2024-02-01 00:00:00+00'")})
)
SELECT video_id, dt, view_count, age_hours, age_bucket, views_per_hour, is_trending
FROM days JOIN builds USING (video_id, rebuilt)
"""


def _invalid_field_sql(path: str, parse: Callable[[str], str]) -> str:
    value = f"(doc ->> '$.{path}')"
    return f"if({value} IS NOT NULL AND {parse(value)} IS NULL, '{path}', NULL)"


_JUDGED_VIDEOS = f"""
SELECT *, [field FOR field IN [
           if(doc IS NULL, 'payload', NULL),
           {_invalid_field_sql("statistics.viewCount", integer)},
           {_invalid_field_sql("statistics.likeCount", integer)},
           {_invalid_field_sql("statistics.commentCount", integer)},
           {_invalid_field_sql("_channel_metadata.subscriberCount", integer)},
           {_invalid_field_sql("_channel_metadata.videoCount", integer)},
           {_invalid_field_sql("snippet.publishedAt", time)}] IF field IS NOT NULL] AS bad_fields
FROM (SELECT *, {valid_json_object_sql("payload")} AS doc FROM raw_content WHERE source = 'youtube')
"""

STRICT_MART_BUILD = f"""
WITH judged AS ({_JUDGED_VIDEOS}), sound AS (SELECT * EXCLUDE (doc) FROM judged WHERE bad_fields = [])
SELECT external_id AS video_id, bad_fields = [] AS accepted, bad_fields, view_count, vph_pct_in_category, is_trending
FROM judged LEFT JOIN ({mart("sound")}) AS built ON built.video_id = external_id
"""

SQL_METRIC_MACROS = f"""
WITH latest AS (
    SELECT external_id AS video_id, fetched_at AS latest_at, view_count, coalesce(like_count, 0) AS like_count,
           coalesce(comment_count, 0) AS comment_count
    FROM raw_metrics_snapshots WHERE source = 'youtube'
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY fetched_at DESC, id DESC) = 1)
SELECT video_id, duration_seconds, tags, engagement_ratio_raw AS stored_ratio, engagement_rate AS stored_rate,
       latest_at, latest_ratio, latest_rate
FROM ({STAGE_VIDEOS})
LEFT JOIN (SELECT video_id, latest_at, {_RATIO} AS latest_ratio, {_RATE} AS latest_rate FROM latest) USING (video_id)
"""
