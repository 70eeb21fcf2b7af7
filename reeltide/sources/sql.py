"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the results of both."""

from reeltide.functions.sql import SPACE, day, valid_json_object_sql, integer, time

LATEST_VIDEO_RECORDS = """
SELECT * FROM video_resources WHERE video_id <> ''
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

LAND_RAW_JSON = f"""
SELECT source, external_id, {day("fetched_at")} AS dt, fetched_at,
       coalesce(doc ->> '$.snippet.title', doc ->> '$.title') AS title, payload
FROM (SELECT *, {valid_json_object_sql("payload")} AS doc FROM raw_content)
"""

READ_LANDED_JSON = rf"""
SELECT object_key, last_modified, parts[2] AS source, TRY_CAST(parts[3][4:] AS DATE) AS dt,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN nullif(doc ->> '$.id', '') END AS external_id,
       doc ->> '$.snippet.title' AS title,
       doc ->> '$.snippet.channelId' AS channel_id,
       {time("doc ->> '$.snippet.publishedAt'")} AS published_at,
       {integer("doc ->> '$.statistics.viewCount'")} AS view_count
FROM (SELECT *, string_split(object_key, '/') AS parts, {valid_json_object_sql("body")} AS doc FROM lake_objects)
WHERE regexp_full_match(object_key, 'raw/[^/]+/dt=\d{{4}}-\d\d-\d\d/[^/]+\.json') AND dt IS NOT NULL AND doc IS NOT NULL
"""

LAKE_INVENTORY = """
SELECT prefix, is_recursive, object_key, last_modified, strlen(body) AS size_bytes
FROM lake_objects
JOIN (VALUES ('raw/youtube/', true), ('raw/youtube/', false), ('archive/', true)) AS listings(prefix, is_recursive)
  ON starts_with(object_key, prefix)
WHERE is_recursive OR NOT contains(rtrim(substr(object_key, length(prefix) + 1), '/'), '/')
"""

LOAD_CHANNEL_WATCHLIST = f"""
SELECT * FROM (
    SELECT regexp_replace(channel_handle, '^{SPACE}+|{SPACE}+$', '', 'g') AS channel_handle,
           nullif(channel_name, '') AS channel_name, nullif(description, '') AS description
    FROM channel_watchlist)
WHERE channel_handle <> ''
"""

LOAD_TYPED_CSV = f"""
SELECT lookup_id, nullif(channel_id, '') AS channel_id, fetched_at, nullif(handle, '') AS handle,
       nullif(title, '') AS title, nullif(country, '') AS country,
       {integer("subscriber_count")} AS subscriber_count, {integer("video_count")} AS video_count,
       hidden_subscriber_count, nullif(uploads_playlist, '') AS uploads_playlist
FROM channel_resources AS c
WHERE (coalesce(c.subscriber_count, '') = '' OR {integer("c.subscriber_count")} IS NOT NULL)
  AND (coalesce(c.video_count, '') = '' OR {integer("c.video_count")} IS NOT NULL)
"""

FLATTEN_API_PAGES = f"""
WITH attempts AS (
    SELECT run_id, program, query_rank, page_no, CASE WHEN http_status = 200 THEN {valid_json_object_sql("body")} END AS doc
    FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, program, query_rank, page_no ORDER BY page_id DESC) = 1
), reached AS (
    SELECT * FROM attempts WHERE page_no = 1
    UNION ALL
    SELECT two.* FROM attempts AS two JOIN attempts AS one USING (run_id, program, query_rank)
    WHERE two.page_no = 2 AND one.page_no = 1
      AND json_array_length(one.doc, '$.items') > 0 AND (one.doc ->> '$.nextPageToken') <> ''
), complete AS (
    SELECT *, json_extract(doc, '$.items[*]') AS items FROM reached
    QUALIFY bool_and(doc IS NOT NULL) OVER (PARTITION BY run_id, program, query_rank)
)
SELECT run_id, program, query_rank, page_no, item_no::INTEGER AS item_no,
       CASE WHEN program = 'competitors' THEN item ->> '$.contentDetails.videoId'
            WHEN program = 'trending' AND json_type(item, '$.id') = 'VARCHAR' THEN item ->> '$.id'
            WHEN program IN ('keywords', 'trending') THEN item ->> '$.id.videoId' END AS video_id
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM complete)
WHERE video_id <> ''
"""

LISTING_QUERIES = """
SELECT run_id, program, query_rank, first(query_text ORDER BY page_id) AS query_text FROM api_pages GROUP BY ALL
"""


def build_candidates_sql(listed_videos_sql: str) -> str:
    """Build SQL that deduplicates the result of ``listed_videos_sql`` by run and video."""
    return f"""
    SELECT run_id, video_id, program, query_rank, page_no, item_no,
           count(*) OVER pair AS sightings, bool_or(program = 'trending') OVER pair AS trending_seen
    FROM ({listed_videos_sql})
    WINDOW pair AS (PARTITION BY run_id, video_id)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, video_id
        ORDER BY program <> 'keywords', program <> 'competitors', query_rank, page_no, item_no) = 1
    """


DEDUPE_PROGRAM_CANDIDATES = build_candidates_sql(FLATTEN_API_PAGES)
