"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the results."""

from reeltide.functions.sql import day, integer
from reeltide.mart.sql import NOW, STAGE_VIDEOS
from reeltide.operators.sql import DEDUPLICATE_READINGS
from reeltide.sources.sql import LATEST_VIDEO_RECORDS

_VIDEO_READINGS = "(SELECT * FROM raw_metrics_snapshots WHERE source = 'youtube')"


def _deduplicated_readings_sql(condition: str = "true") -> str:
    return f"""(
    SELECT * FROM {_VIDEO_READINGS} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY external_id, fetched_at ORDER BY id DESC) = 1)"""


def _delta_sql(views: str, prior_views: str) -> str:
    return (
        f"CASE WHEN {views} IS NOT NULL THEN coalesce({views} - {prior_views}, 0) END"
    )


APPEND_METRIC_SNAPSHOTS = f"""
SELECT 'youtube' AS source, video_id AS external_id, {NOW} AS fetched_at,
       counts[1] AS view_count, counts[2] AS like_count, counts[3] AS comment_count
FROM (
    SELECT video_id, [statistics.viewCount, statistics.likeCount, statistics.commentCount] AS texts,
           list_transform(texts, lambda text: {integer("text")}) AS numbers,
           CASE WHEN list_count(numbers) = list_count(texts) THEN numbers END AS counts
    FROM ({LATEST_VIDEO_RECORDS}))
WHERE video_id IN (SELECT external_id FROM raw_content WHERE source = 'youtube')
"""

VIEW_DELTAS = f"""
WITH moments AS {_deduplicated_readings_sql()}, latest AS (
    SELECT * FROM moments QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY external_id)
)
SELECT l.external_id, l.fetched_at AS latest_at, l.view_count AS latest_views,
       {_delta_sql("l.view_count", "a.view_count")} AS delta_views_24h,
       {_delta_sql("l.view_count", "b.view_count")} AS delta_views_48h
FROM latest AS l
ASOF LEFT JOIN moments AS a ON a.external_id = l.external_id AND l.fetched_at - to_hours(24) >= a.fetched_at
ASOF LEFT JOIN moments AS b ON b.external_id = l.external_id AND l.fetched_at - to_hours(48) >= b.fetched_at
"""

ROLLING_VIEW_DELTAS = f"""
SELECT r.id, r.external_id, r.fetched_at, p.id AS prior_id, {_delta_sql("r.view_count", "p.view_count")} AS delta_views_24h
FROM {_VIDEO_READINGS} AS r
ASOF LEFT JOIN {_deduplicated_readings_sql()} AS p ON p.external_id = r.external_id AND r.fetched_at - to_hours(24) >= p.fetched_at
"""

VIEW_COUNT_DROPS = f"""
SELECT id, external_id, fetched_at, view_count, lag(id) OVER past AS previous_id,
       lag(view_count) OVER past - view_count AS views_lost
FROM {_VIDEO_READINGS} WHERE view_count IS NOT NULL
WINDOW past AS (PARTITION BY external_id ORDER BY fetched_at, id)
QUALIFY views_lost > 0
"""

LATEST_LOAD_TIME = """
SELECT source, coalesce(max(fetched_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS loaded_until,
       count(id) = 0 AS used_default
FROM (VALUES ('youtube'), ('forum'), ('podcast')) AS wanted(source) LEFT JOIN raw_metrics_snapshots USING (source)
GROUP BY source
"""

SNAPSHOT_SERIES_LISTS = f"""
SELECT source, external_id, list({day("fetched_at")} ORDER BY fetched_at) AS reading_dates,
       list(view_count ORDER BY fetched_at) AS view_counts, list(like_count ORDER BY fetched_at) AS like_counts,
       list(comment_count ORDER BY fetched_at) AS comment_counts
FROM ({DEDUPLICATE_READINGS})
GROUP BY source, external_id
"""

DAILY_VIEW_SPINE = f"""
SELECT *, view_count - lag(view_count) OVER (PARTITION BY external_id ORDER BY date_day) AS views_gained
FROM (
    SELECT external_id, date_day, count(*) FILTER (read_on = date_day) AS n_readings,
           last(view_count ORDER BY fetched_at, id) FILTER (view_count IS NOT NULL) AS view_count
    FROM (SELECT *, {day("fetched_at")} AS read_on FROM {_VIDEO_READINGS})
    JOIN (SELECT DATE '2024-01-01' + range::INTEGER AS date_day FROM range(30)) ON read_on <= date_day
    GROUP BY external_id, date_day)
"""

VIEW_GROWTH_CURVE = f"""
WITH grid AS (
    SELECT unnest([true, false]) AS is_short, range::INTEGER AS age_hour FROM range(1, 169)
), readings AS {_deduplicated_readings_sql("view_count IS NOT NULL")}, instants AS (
    SELECT video_id, is_short, age_hour, published_at + to_hours(age_hour) AS instant
    FROM ({STAGE_VIDEOS}) JOIN grid USING (is_short)
    JOIN (SELECT external_id, max(fetched_at) AS read_until FROM readings GROUP BY ALL) ON external_id = video_id
    WHERE instant <= read_until
), counted AS (
    SELECT is_short, age_hour, view_count
    FROM instants ASOF JOIN readings ON external_id = video_id AND instant >= fetched_at
)
SELECT if(is_short, 'shorts', 'regular') AS content_type, age_hour,
       count(view_count) AS n_videos, avg(view_count) AS mean_views
FROM grid LEFT JOIN counted USING (is_short, age_hour)
GROUP BY ALL
"""
