"""DuckDB reference queries for the streaming jobs. The tests compare them with each job's final output."""

from reeltide.channels.sql import ATTACH_CHANNEL_STATS
from reeltide.gates.sql import GATE_VIDEOS
from reeltide.metrics.sql import VIEW_DELTAS
from reeltide.sources.sql import READ_LANDED_JSON

# All candidate copies of new documents. The ingestion stream keeps whichever copy of each arrives first.
UNSTORED_LANDED_COPIES = f"""
SELECT source, external_id, object_key, last_modified, title
FROM ({READ_LANDED_JSON}) ANTI JOIN raw_content USING (source, external_id)
WHERE external_id IS NOT NULL
"""

STREAM_GATE_VIDEOS = f"""
SELECT fetch_id, g.video_id, detected_language, category_name, detected_topics, subscriber_count
FROM ({GATE_VIDEOS}) AS g JOIN ({ATTACH_CHANNEL_STATS}) USING (fetch_id)
WHERE is_relevant AND g.video_id <> ''
"""

STREAM_SKIP_RECENT = """
WITH RECURSIVE unstored AS (
    SELECT fetch_id, run_id, video_id, v.fetched_at, snippet.title AS title
    FROM video_resources AS v ANTI JOIN raw_content AS d
      ON source = 'youtube' AND external_id = video_id
     AND d.fetched_at BETWEEN v.fetched_at - INTERVAL 168 HOURS AND v.fetched_at
    WHERE video_id <> ''
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY video_id, v.fetched_at)
), passes AS (
    SELECT video_id, min(fetched_at) AS fetched_at FROM unstored GROUP BY video_id
    UNION ALL
    SELECT video_id, min(u.fetched_at) FROM passes AS p JOIN unstored AS u USING (video_id)
    WHERE u.fetched_at > p.fetched_at + INTERVAL 168 HOURS GROUP BY video_id
)
FROM unstored SEMI JOIN passes USING (video_id, fetched_at)
"""

STREAM_LATEST_METRICS = """
SELECT source, external_id, fetched_at AS latest_at, view_count, like_count, comment_count,
       count(*) OVER (PARTITION BY source, external_id) AS n_readings
FROM raw_metrics_snapshots
QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY fetched_at DESC, id DESC) = 1
"""

STREAM_VIEW_DELTAS = VIEW_DELTAS

STREAM_HOURLY_ACTIVITY = """
SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start, count(*) AS n_readings,
       count(DISTINCT external_id) AS n_items, count(*) - count(view_count) AS n_null_views
FROM raw_metrics_snapshots
GROUP BY ALL
"""
