"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the results."""

from __future__ import annotations

# Regex matching a single Unicode whitespace character.
SPACE = r"[\s\x0b\x85\p{Z}]"


def integer(text: str) -> str:
    """Return SQL that parses an integer string; null if invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def time(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with a UTC offset; null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def utc_day_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start of its UTC day."""
    return f"timezone('UTC', CAST({day(timestamp)} AS TIMESTAMP))"


def valid_json_object_sql(text: str) -> str:
    """Return SQL that casts a string to JSON; null unless it is a single valid object."""
    return rf"CASE WHEN regexp_matches({text}, '^\s*\{{') THEN TRY_CAST({text} AS JSON) END"


def host(url: str) -> str:
    """Return SQL that extracts the host from a URL."""
    without_scheme = f"replace(replace(replace({url}, 'android-app://', ''), 'http://', ''), 'https://', '')"
    return f"regexp_extract({without_scheme}, '^[^/?]*')"


def url_parameter_sql(url: str, name: str) -> str:
    """Return SQL that extracts the named query parameter from a URL."""
    return f"nullif(string_split(string_split({url}, '{name}=')[2], '&')[1], '')"


SURROGATE_KEYS = """
SELECT fetch_id,
       md5(run_id || '-' || coalesce(video_id, '_dbt_utils_surrogate_key_null_')
                  || '-' || coalesce(snippet.channelId, '_dbt_utils_surrogate_key_null_')) AS record_key,
       md5(concat(run_id, '-', video_id, '-', snippet.channelId)) AS legacy_key
FROM video_resources
"""

SAFE_ARITHMETIC = """
SELECT id,
       coalesce(like_count, 0) + coalesce(comment_count, 0) AS reactions,
       coalesce(view_count, 0) - reactions AS passive_views,
       like_count / nullif(view_count, 0) AS likes_per_view
FROM raw_metrics_snapshots
"""

VIEW_HISTOGRAM = """
SELECT source,
       CAST(CASE WHEN view_count < 1000 THEN 0 WHEN view_count >= 101000 THEN 21
                 ELSE (view_count - 1000) // 5000 + 1 END AS INTEGER) AS bucket,
       count(*) AS n_rows, min(view_count) AS min_views, max(view_count) AS max_views
FROM raw_metrics_snapshots
GROUP BY ALL
"""

URL_COMPONENTS = f"""
SELECT page_id,
       {host("url")} AS host,
       CASE WHEN contains(rest, '/') THEN string_split(substr(rest, strpos(rest, '/') + 1), '?')[1]
            WHEN contains(rest, '?') THEN '' ELSE rest END AS path,
       {url_parameter_sql("url", "utm_source")} AS utm_source,
       {url_parameter_sql("url", "utm_medium")} AS utm_medium
FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS rest FROM pages)
"""

SLUGIFY_TITLES = """
SELECT fetch_id, CASE WHEN regexp_matches(kept, '^[0-9]') THEN '_' || kept ELSE kept END AS slug
FROM (
    SELECT *, regexp_replace(regexp_replace(lower(snippet.title), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS kept
    FROM video_resources)
"""
