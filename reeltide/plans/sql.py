"""Independent DuckDB SQL reference implementations of this package's queries, used by tests to verify the results."""

from reeltide.channels.sql import ATTACH_CHANNEL_STATS, LATEST_CHANNEL_LOOKUPS, handle
from reeltide.functions.sql import day, valid_json_object_sql, integer, time
from reeltide.gates.sql import GATE_VIDEOS
from reeltide.mart.sql import mart
from reeltide.sources.sql import (
    FLATTEN_API_PAGES,
    LISTING_QUERIES,
    READ_LANDED_JSON,
    build_candidates_sql,
)


def _fetched_videos_sql(listings_sql: str) -> str:
    return f"""
    SELECT c.video_id, c.run_id, program, query_rank, trending_seen, fetch_id, fetched_at, snippet, statistics,
           content_details, detected_language, category_name, detected_topics, is_relevant
    FROM ({build_candidates_sql(listings_sql)}) AS c
    JOIN video_resources USING (run_id, video_id)
    JOIN ({GATE_VIDEOS}) USING (fetch_id)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY c.run_id, c.video_id)
    """


def _inserted_videos_sql(listings_sql: str) -> str:
    return f"""
    SELECT f.*, subscriber_count
    FROM ({_fetched_videos_sql(listings_sql)}) AS f JOIN ({ATTACH_CHANNEL_STATS}) USING (fetch_id)
    WHERE is_relevant AND f.video_id NOT IN (SELECT external_id FROM raw_content WHERE source = 'youtube')
    QUALIFY run_id = min(run_id) OVER (PARTITION BY f.video_id)
    """


FETCHED_CANDIDATES = _fetched_videos_sql(FLATTEN_API_PAGES)

_INSERTED_VIDEOS = _inserted_videos_sql(FLATTEN_API_PAGES)

_PLANNED_LISTED_VIDEOS = f"""
SELECT listed.*
FROM ({FLATTEN_API_PAGES}) AS listed
JOIN ({LISTING_QUERIES}) USING (run_id, program, query_rank)
JOIN (SELECT run_id, video_id, last(snippet.publishedAt ORDER BY fetch_id) AS sent FROM video_resources GROUP BY ALL)
    USING (run_id, video_id)
WHERE CASE program
    WHEN 'keywords' THEN query_text IN (SELECT entry FROM gate_lists WHERE list_name = 'niche_topics')
                         AND {time("sent")} >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    WHEN 'competitors' THEN ({handle("query_text")}) IN (SELECT {handle("channel_handle")} FROM channel_watchlist)
    WHEN 'trending' THEN upper(query_text) IN ('US', 'IN', 'AU') END
"""


def _channel_lookup_sql(documents: str) -> str:
    return f"""
    SELECT d.*, c.channel_id IS NOT NULL AS updated,
           c.channel_id AS looked_up, c.subscriber_count AS subscribers, c.video_count AS videos,
           c.hidden_subscriber_count AS hidden
    FROM (SELECT *, {valid_json_object_sql("payload")} AS doc FROM {documents}) AS d
    LEFT JOIN ({LATEST_CHANNEL_LOOKUPS}) AS c
      ON c.channel_id = CASE WHEN d.source = 'youtube' AND (doc ->> '$._channel_metadata') IS NULL
                             THEN doc ->> '$.snippet.channelId' END
    """


_DOCUMENTS_WITH_LOOKUP = _channel_lookup_sql("raw_content")

INGEST_RUN = f"""
SELECT video_id, run_id, program, trending_seen, fetched_at, snippet.title AS title, detected_language, category_name,
       detected_topics, subscriber_count
FROM ({_INSERTED_VIDEOS})
"""

INGEST_FROM_CONFIG_FILES = f"""
SELECT video_id, run_id, program, query_text, trending_seen, {time("snippet.publishedAt")} AS published_at,
       category_name, detected_topics, subscriber_count
FROM ({_inserted_videos_sql(_PLANNED_LISTED_VIDEOS)}) JOIN ({LISTING_QUERIES}) USING (run_id, program, query_rank)
"""

LAKE_LIFECYCLE = f"""
SELECT source, external_id, {day("fetched_at")} AS dt, fetched_at,
       if(source = 'youtube' AND NOT regexp_matches(lower(audio_language), '^(en|zxx$|$)'), 'archive', 'raw') AS area,
       readable AND area = 'raw' AS restored, title, audio_language
FROM (
    SELECT source, external_id, fetched_at, doc IS NOT NULL AS readable, doc ->> '$.snippet.title' AS title,
           doc ->> '$.snippet.defaultAudioLanguage' AS audio_language
    FROM (SELECT *, {valid_json_object_sql("payload")} AS doc FROM raw_content)
    UNION ALL
    SELECT 'youtube', video_id, fetched_at, true, snippet.title, snippet.defaultAudioLanguage FROM ({_INSERTED_VIDEOS}))
"""

# The ingest run report, excluding the nondeterministic sample keys and duration.
INGEST_RUN_COUNTS = f"""
SELECT run_id, count(f.video_id) AS total_fetched,
       count(*) FILTER (f.program = 'keywords') AS from_keywords,
       count(*) FILTER (f.program = 'competitors') AS from_competitors,
       count(*) FILTER (f.program = 'trending') AS from_trending,
       count(*) FILTER (f.is_relevant) AS total_after_filters,
       count(i.fetch_id) AS total_inserted
FROM (SELECT DISTINCT run_id FROM api_pages)
LEFT JOIN ({FETCHED_CANDIDATES}) AS f USING (run_id)
LEFT JOIN (SELECT fetch_id FROM ({_INSERTED_VIDEOS})) AS i ON i.fetch_id = f.fetch_id
GROUP BY run_id
"""

INSERT_IF_ABSENT = f"""
SELECT source, external_id, false AS inserted, fetched_at, ({valid_json_object_sql("payload")}) ->> '$.snippet.title' AS title
FROM raw_content
UNION ALL
SELECT source, external_id, true, last_modified, title
FROM ({READ_LANDED_JSON}) ANTI JOIN raw_content USING (source, external_id)
WHERE external_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY last_modified, object_key) = 1
"""

SKIP_RECENTLY_FETCHED = """
SELECT fetch_id, video_id, d.fetched_at AS stored_at
FROM video_resources LEFT JOIN raw_content AS d ON d.source = 'youtube' AND d.external_id = video_id
WHERE video_id <> '' AND (d.fetched_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00') IS NOT TRUE
"""

BACKFILL_CHANNEL_METADATA = f"""
SELECT id, source, external_id, updated, doc ->> '$.snippet.title' AS title,
       coalesce(looked_up, doc ->> '$._channel_metadata.channelId') AS channel_id,
       coalesce(subscribers, {integer("doc ->> '$._channel_metadata.subscriberCount'")}) AS subscriber_count,
       coalesce(videos, {integer("doc ->> '$._channel_metadata.videoCount'")}) AS video_count,
       CASE json_extract(doc, '$._channel_metadata.hiddenSubscriberCount')
           WHEN 'true' THEN true WHEN 'false' THEN false ELSE hidden END AS hidden_subscribers
FROM ({_DOCUMENTS_WITH_LOOKUP})
"""

ARCHIVE_NON_ENGLISH_AUDIO = f"""
SELECT object_key, doc ->> '$.snippet.defaultAudioLanguage' AS audio_language,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN regexp_matches(lower(coalesce(audio_language, '')), '^(en|zxx$|$)') THEN 'kept'
            ELSE 'archived' END AS outcome,
       if(outcome = 'archived', 'archive/', '') || object_key AS final_key
FROM (SELECT *, {valid_json_object_sql("body")} AS doc FROM lake_objects WHERE starts_with(object_key, 'raw/youtube/'))
"""

DAILY_REFRESH = f"""
WITH refreshed AS (
    SELECT source, external_id, fetched_at, false AS is_new,
           if(updated,
              json_merge_patch(doc, {{'_channel_metadata': {{'subscriberCount': subscribers}}}}::JSON)::VARCHAR,
              payload) AS payload
    FROM ({_DOCUMENTS_WITH_LOOKUP})
    UNION ALL
    SELECT 'youtube', video_id, fetched_at, true,
           {{'snippet': snippet, 'statistics': statistics, 'contentDetails': content_details,
             '_channel_metadata': {{'subscriberCount': subscriber_count}},
             '_source_flags': {{'youtube_trending': trending_seen}}}}::JSON::VARCHAR
    FROM ({_INSERTED_VIDEOS})
)
SELECT video_id, is_new, content_type, channel_subscriber_count, views_per_hour, views_per_hour_per_1k_subs,
       vph_pct_in_category, vph_pct_in_channel, is_trending, trending_reason
FROM ({mart("refreshed")}) JOIN refreshed ON source = 'youtube' AND external_id = video_id
"""

CATALOG_WAREHOUSE = f"""
WITH merged AS (
    SELECT source, external_id, fetched_at, payload FROM raw_content
    UNION ALL
    SELECT source, external_id, last_modified, body
    FROM ({READ_LANDED_JSON}) ANTI JOIN raw_content USING (source, external_id)
    JOIN lake_objects USING (object_key, last_modified)
    WHERE external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY last_modified, object_key) = 1
), counted AS (
    SELECT source, fetched_at, true AS is_document, video_id, is_trending,
           coalesce(subscribers, channel_subscriber_count) AS subscribers
    FROM ({_channel_lookup_sql("merged")}) LEFT JOIN ({mart("merged")}) ON video_id = if(source = 'youtube', external_id, NULL)
    UNION ALL BY NAME
    SELECT source, fetched_at, false AS is_document FROM raw_metrics_snapshots
)
SELECT source, {day("fetched_at")} AS dt, count(*) FILTER (is_document) AS n_documents,
       count(*) FILTER (NOT is_document) AS n_readings, count(video_id) AS n_staged,
       count(subscribers) AS n_with_subscribers, count(*) FILTER (is_trending) AS n_trending
FROM counted GROUP BY ALL
"""
