"""What the queries of this package return, stated independently in DuckDB SQL. The tests compare the two."""

from reeltide.functions.sql import SPACE, integer, time
from reeltide.sources.sql import LATEST_VIDEO_RECORDS


def handle(text: str) -> str:
    """SQL that normalises a channel handle."""
    return f"'@' || nullif(lower(ltrim(regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g'), '@')), '')"


LATEST_CHANNEL_LOOKUPS = f"""
SELECT * REPLACE ({integer("subscriber_count")} AS subscriber_count, {integer("video_count")} AS video_count)
FROM channel_resources WHERE channel_id <> ''
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
"""

ATTACH_CHANNEL_STATS = f"""
SELECT fetch_id, video_id, v.snippet.channelId AS channel_id, c.channel_id IS NOT NULL AS matched,
       subscriber_count, video_count, hidden_subscriber_count AS hidden_subscribers
FROM video_resources AS v LEFT JOIN ({LATEST_CHANNEL_LOOKUPS}) AS c ON c.channel_id = v.snippet.channelId
"""

RESOLVE_CHANNEL_HANDLES = f"""
SELECT w.handle, n_entries, channel_id, title, uploads_playlist
FROM (SELECT {handle("channel_handle")} AS handle, count(*) AS n_entries FROM channel_watchlist GROUP BY ALL) AS w
LEFT JOIN ({LATEST_CHANNEL_LOOKUPS}) AS c ON w.handle = {handle("c.handle")}
WHERE w.handle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.handle ORDER BY channel_id) = 1
"""

COMPETITOR_UPLOAD_LISTS = f"""
WITH uploads AS (
    SELECT snippet.channelId AS owner,
           list(video_id ORDER BY published DESC NULLS LAST, video_id) AS ids,
           list(snippet.title ORDER BY published DESC NULLS LAST, video_id) AS names
    FROM (SELECT *, {time("snippet.publishedAt")} AS published FROM ({LATEST_VIDEO_RECORDS}))
    GROUP BY ALL
)
SELECT handle, channel_id, coalesce(ids[:500], []) AS video_ids, coalesce(names[:500], []) AS titles
FROM ({RESOLVE_CHANNEL_HANDLES}) LEFT JOIN uploads ON owner = channel_id AND uploads_playlist <> ''
"""

CHANNEL_HISTORY_MERGE = f"""
WITH lookups AS (
    SELECT channel_id, fetched_at, handle, {integer("subscriber_count")} AS subscribers
    FROM channel_resources WHERE channel_id <> ''
    QUALIFY row_number() OVER (PARTITION BY channel_id, fetched_at ORDER BY lookup_id DESC) = 1
), openings AS (
    SELECT * FROM lookups
    WINDOW past AS (PARTITION BY channel_id ORDER BY fetched_at)
    QUALIFY row_number() OVER past = 1 OR handle IS DISTINCT FROM lag(handle) OVER past
         OR subscribers IS DISTINCT FROM lag(subscribers) OVER past
)
SELECT channel_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY channel_id ORDER BY fetched_at) AS valid_to,
       valid_to IS NULL AS is_current, handle, subscribers AS subscriber_count
FROM openings
"""

RECORDING_DISTANCES = """
WITH places AS (
    SELECT fetch_id, fetched_at, snippet.channelId AS channel_id,
           recording_details.latitude AS lat, recording_details.longitude AS lon
    FROM video_resources WHERE channel_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
), legs AS (
    SELECT *, lag(places) OVER (PARTITION BY channel_id ORDER BY fetched_at, fetch_id) AS origin FROM places
)
SELECT fetch_id, channel_id, origin.fetch_id AS previous_fetch_id,
       CASE WHEN origin IS NOT NULL THEN 7922 * asin(sqrt(least(1,
           pow(sin(radians(lat - origin.lat) / 2), 2)
           + cos(radians(origin.lat)) * cos(radians(lat)) * pow(sin(radians(lon - origin.lon) / 2), 2)))) END
           AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM legs
"""
