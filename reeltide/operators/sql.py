"""Independent DuckDB SQL reference queries. Tests compare this package's results against them."""

from reeltide.functions.sql import day

DEDUPLICATE_READINGS = f"""
SELECT * FROM raw_metrics_snapshots
QUALIFY row_number() OVER (PARTITION BY source, external_id, {day("fetched_at")} ORDER BY fetched_at DESC, id DESC) = 1
"""

UNION_RELATIONS = """
SELECT 'api' AS source_relation, run_id, video_id AS external_id, fetched_at, statistics.viewCount AS view_count,
       NULL::VARCHAR AS source, NULL::BIGINT AS like_count, NULL::BIGINT AS comment_count
FROM video_resources
UNION ALL
SELECT 'snapshots', NULL, external_id, fetched_at, view_count::VARCHAR, source, like_count, comment_count
FROM raw_metrics_snapshots
UNION ALL
SELECT 'documents', NULL, external_id, fetched_at, NULL, source, NULL, NULL FROM raw_content
"""

PIVOT_AUDIO_LANGUAGES = """
SELECT channel_id,
       count(*) FILTER (audio = 'en') AS lang_en,
       count(*) FILTER (audio = 'en-US') AS lang_en_us,
       count(*) FILTER (audio = 'en-GB') AS lang_en_gb,
       count(*) FILTER (audio = 'hi') AS lang_hi,
       count(*) FILTER (audio = 'zxx') AS lang_zxx,
       count(*) FILTER (audio = 'ko') AS lang_ko,
       count(DISTINCT video_id) FILTER (audio LIKE 'en%') AS videos_en
FROM (SELECT video_id, snippet.channelId AS channel_id, snippet.defaultAudioLanguage AS audio FROM video_resources)
GROUP BY channel_id
"""

UNPIVOT_CHANNEL_FIELDS = """
SELECT lookup_id, channel_id,
       unnest(['handle', 'title', 'country', 'subscriber_count', 'video_count', 'hidden_subscriber_count'])
           AS field_name,
       unnest([handle, title, country, subscriber_count, video_count, hidden_subscriber_count::VARCHAR]) AS field_value
FROM channel_resources
"""

COLUMN_VALUES_BY_FREQUENCY = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, channel_id NULLS LAST) AS INTEGER) AS place, channel_id, n_rows
FROM (
    SELECT snippet.channelId AS channel_id, count(*) AS n_rows FROM video_resources
    WHERE fetched_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00' GROUP BY ALL)
QUALIFY place <= 100
"""

SELECT_EXCEPT_GROUPED = """
SELECT program AS req_program_key, query_text AS req_query_text_key, page_no AS req_page_no_key,
       http_status AS req_http_status_key, count(*) AS n_rows
FROM api_pages
GROUP BY ALL
"""

BLANKS_TO_NULLS = """
SELECT lookup_id, nullif(channel_id, '') AS channel_id, fetched_at, nullif(handle, '') AS handle,
       nullif(title, '') AS title, nullif(country, '') AS country, nullif(subscriber_count, '') AS subscriber_count,
       nullif(video_count, '') AS video_count, hidden_subscriber_count, nullif(uploads_playlist, '') AS uploads_playlist
FROM channel_resources
"""
