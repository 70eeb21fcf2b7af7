"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the results."""

from reeltide.functions.sql import day, valid_json_object_sql, utc_day_start_sql
from reeltide.mart.sql import BUILD_ENGAGEMENT_MART, NOW, STAGE_VIDEOS
from reeltide.sources.sql import READ_LANDED_JSON

RUN_QUALITY_SUITE = f"""
WITH staging AS ({STAGE_VIDEOS}), mart AS ({BUILD_ENGAGEMENT_MART}), counted(check_name, failures) AS (
    SELECT 'raw.source.not_null', count(*) - count(source) FROM raw_content
    UNION ALL SELECT 'raw.external_id.not_null', count(*) - count(external_id) FROM raw_content
    UNION ALL SELECT 'raw.payload.not_null', count(*) - count(payload) FROM raw_content
    UNION ALL SELECT 'staging.video_id.unique', count(video_id)
              FROM (SELECT video_id FROM staging GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'staging.video_id.not_null', count(*) - count(video_id) FROM staging
    UNION ALL SELECT 'staging.published_at.not_null', count(*) - count(published_at) FROM staging
    UNION ALL SELECT 'staging.view_count.not_null', count(*) - count(view_count) FROM staging
    UNION ALL SELECT 'staging.engagement_rate.accepted_range', count(*) FROM staging WHERE engagement_rate < 0
    UNION ALL SELECT 'staging.engagement_ratio_raw.accepted_range', count(*) FROM staging WHERE engagement_ratio_raw < 0
    UNION ALL SELECT 'mart.video_id.unique', count(video_id)
              FROM (SELECT video_id FROM mart GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart.video_id.not_null', count(*) - count(video_id) FROM mart
    UNION ALL SELECT 'mart.engagement_tier.accepted_values', count(DISTINCT engagement_tier)
              FROM mart WHERE engagement_tier NOT IN ('high', 'medium', 'low', 'very_low')
    UNION ALL SELECT 'mart.is_trending.not_null', count(*) - count(is_trending) FROM mart
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM counted
"""

CHECKS_FROM_YAML = f"""
WITH staging AS ({STAGE_VIDEOS}), counted(check_name, failures, should_warn, should_error) AS (
    FROM ({RUN_QUALITY_SUITE})
    UNION ALL
    SELECT 'staging.category_id.relationships', count(category_id) AS n, n > 0, n > 0
    FROM staging ANTI JOIN video_categories USING (category_id)
    UNION ALL
    SELECT 'staging.channel_subscriber_count.not_null_proportion', count(*) AS n, n > 0, n > 20
    FROM (SELECT 1 FROM staging GROUP BY category_id HAVING 10 * count(channel_subscriber_count) < 7 * count(*))
    UNION ALL
    SELECT 'mart.channel_id.unique', coalesce(max(n_rows) FILTER (n_rows > 1), 0) AS n, n > 5, n > 50
    FROM (SELECT count(channel_id) AS n_rows FROM ({BUILD_ENGAGEMENT_MART}) WHERE is_trending GROUP BY channel_id)
    UNION ALL
    SELECT 'readings.like_count.expression_is_true', count(DISTINCT external_id) AS n, n > 0, n > 100
    FROM raw_metrics_snapshots WHERE source = 'youtube' AND like_count > view_count
    UNION ALL
    SELECT 'readings.fetched_at.recency', count(*) AS n, n > 0, n > 0
    FROM (SELECT 1 FROM raw_metrics_snapshots GROUP BY source HAVING max(fetched_at) < {NOW} - INTERVAL 24 HOURS)
)
SELECT *, CASE WHEN should_error AND check_name NOT LIKE '%relationships' THEN 'error'
               WHEN should_warn THEN 'warn' ELSE 'pass' END AS status
FROM counted
"""

CHECK_UNIQUE_COMBINATION = """
SELECT source, external_id, fetched_at, count(*) AS n_records FROM raw_metrics_snapshots
GROUP BY ALL HAVING n_records >= 2
"""

CHECK_SEVERITY_ROLLUP = f"""
WITH counted(check_name, failures, should_warn, should_error) AS (
    SELECT 'views_present', count(*) AS n, n > 0, n > 1000
    FROM raw_metrics_snapshots WHERE source = 'youtube' AND view_count IS NULL
    UNION ALL
    SELECT 'likes_not_negative', count(*) AS n, n > 0, n > 0 FROM raw_metrics_snapshots WHERE like_count < 0
    UNION ALL
    SELECT 'readings_unique', coalesce(sum(n_records), 0)::BIGINT AS n, n > 10, n > 100000
    FROM ({CHECK_UNIQUE_COMBINATION})
    UNION ALL
    SELECT 'hidden_likes_exist', count(*) AS n, n < 1, n < 1 FROM raw_metrics_snapshots WHERE like_count IS NULL
)
SELECT *, CASE WHEN should_error AND check_name <> 'likes_not_negative' THEN 'error'
               WHEN should_warn THEN 'warn' ELSE 'pass' END AS status
FROM counted
"""

CHECK_VALUE_LISTS = """
SELECT 'accepted_values' AS check_name, country, count(*) AS n_records FROM channel_resources
WHERE country NOT IN ('US', 'IN', 'AU', 'GB', 'CA', 'DE', 'FR', 'ES', 'JP', 'BR') GROUP BY country
UNION ALL
SELECT 'not_accepted_values', country, count(*) FROM channel_resources
WHERE country IN ('ZZ', 'XX', 'N/A', '') GROUP BY country
"""

CHECK_ACCEPTED_RANGE = """
SELECT 'views_positive' AS check_name, id, view_count AS checked_value FROM raw_metrics_snapshots WHERE view_count <= 0
UNION ALL
SELECT 'views_fit_32_bits', id, view_count FROM raw_metrics_snapshots WHERE view_count > 2147483647
UNION ALL
SELECT 'likes_in_range', id, like_count FROM raw_metrics_snapshots WHERE like_count NOT BETWEEN 0 AND 100000000
"""

CHECK_EXPRESSIONS = """
SELECT 'reactions_within_views' AS check_name, id AS row_id FROM raw_metrics_snapshots
WHERE source = 'youtube' AND like_count::HUGEINT + comment_count > view_count
UNION ALL
SELECT 'playlist_matches_channel', lookup_id FROM channel_resources WHERE uploads_playlist <> 'UP' || channel_id[3:]
"""

CHECK_NOT_EMPTY_STRING = """
SELECT 'title_trimmed' AS check_name, lookup_id, title AS checked_value
FROM channel_resources WHERE regexp_full_match(title, ' *')
UNION ALL
SELECT 'handle_trimmed', lookup_id, handle FROM channel_resources WHERE regexp_full_match(handle, ' *')
UNION ALL
SELECT 'title_untrimmed', lookup_id, title FROM channel_resources WHERE title = ''
"""

CHECK_AT_LEAST_ONE = """
SELECT source, external_id, count(*) AS n_rows FROM raw_metrics_snapshots
GROUP BY ALL HAVING bool_and(like_count IS NULL)
"""

CHECK_NOT_CONSTANT = """
SELECT source, external_id, any_value(r.view_count) AS view_count, count(*) AS n_rows FROM raw_metrics_snapshots AS r
GROUP BY ALL HAVING count(DISTINCT r.view_count) = 1
"""

CHECK_NOT_NULL_PROPORTION = """
SELECT source, external_id, count(*) AS n_rows, count(comment_count) / n_rows AS not_null_proportion
FROM raw_metrics_snapshots
GROUP BY source, external_id HAVING 10 * count(comment_count) < 9 * n_rows
"""

CHECK_SEQUENTIAL_VALUES = f"""
SELECT *, lag(reading_date) OVER (PARTITION BY source, external_id ORDER BY reading_date) AS previous_date
FROM (SELECT DISTINCT source, external_id, {day("fetched_at")} AS reading_date FROM raw_metrics_snapshots)
QUALIFY reading_date - previous_date > 1
"""

CHECK_EXCLUSIVE_RANGES = """
WITH requests AS (
    SELECT *, lead(requested_at) OVER (PARTITION BY run_id ORDER BY requested_at, received_at NULLS LAST, page_id)
                  AS next_requested_at
    FROM (SELECT DISTINCT * FROM api_pages)
), spans AS (
    SELECT *, unnest(['allowed', 'not_allowed', 'required']) AS gaps,
           epoch_us(received_at) - epoch_us(requested_at) AS span,
           epoch_us(next_requested_at) - epoch_us(received_at) AS gap
    FROM requests
)
SELECT gaps, page_id, run_id, next_requested_at,
       span IS NULL OR span < 0 OR (span = 0 AND gaps <> 'required') AS bad_bounds,
       next_requested_at IS NOT NULL
           AND (gap IS NULL OR gap < 0 OR gaps = if(gap = 0, 'required', 'not_allowed')) AS bad_gap
FROM spans WHERE bad_bounds OR bad_gap
"""

CHECK_RECENCY = f"""
SELECT * FROM (
    SELECT 'series_12_hours' AS check_name, source, external_id, max(fetched_at) AS most_recent,
           {NOW} - to_hours(12) AS threshold
    FROM raw_metrics_snapshots GROUP BY source, external_id
    UNION ALL
    SELECT 'series_3_days', source, external_id, {utc_day_start_sql("max(fetched_at)")}, {NOW} - to_hours(72)
    FROM raw_metrics_snapshots GROUP BY source, external_id
    UNION ALL
    SELECT 'source_freshness', source, NULL, max(fetched_at), {NOW} - to_minutes(10) FROM raw_content GROUP BY source)
WHERE most_recent < threshold
"""

CHECK_RELATIONSHIPS = """
SELECT id, external_id FROM raw_metrics_snapshots ANTI JOIN raw_content USING (source, external_id)
WHERE source = 'youtube'
"""

CHECK_CARDINALITY_EQUALITY = f"""
SELECT * FROM (
    SELECT 'table' AS side, channel_id, count(*) AS n_rows FROM ({STAGE_VIDEOS}) GROUP BY channel_id
    UNION ALL
    SELECT 'lake', channel_id, count(*) FROM ({READ_LANDED_JSON}) WHERE source = 'youtube' GROUP BY channel_id)
QUALIFY count(*) OVER (PARTITION BY channel_id, n_rows) = 1
"""

CHECK_EQUALITY = f"""
SELECT * FROM (
    SELECT 'a_minus_b' AS which_diff, source, external_id, ({valid_json_object_sql("payload")}) ->> '$.snippet.title' AS title
    FROM raw_content
    UNION
    SELECT 'b_minus_a', source, external_id, title FROM ({READ_LANDED_JSON}))
QUALIFY count(*) OVER (PARTITION BY source, external_id, title) = 1
"""

CHECK_ROW_COUNTS = f"""
SELECT source, dt, lake_rows, table_rows, abs(lake_rows - table_rows) AS diff_count,
       CASE sign(lake_rows - table_rows) WHEN 1 THEN diff_count WHEN 0 THEN 1 ELSE 0 END AS row_count_delta
FROM (SELECT source, dt, count(*) AS lake_rows FROM ({READ_LANDED_JSON}) GROUP BY ALL)
FULL JOIN (SELECT source, {day("fetched_at")} AS dt, count(*) AS table_rows FROM raw_content GROUP BY ALL)
    USING (source, dt)
"""

CHECK_COLUMN_SET = """
WITH expected(table_name, column_name) AS (
    SELECT 'raw_content', unnest(['PAYLOAD', 'ID', 'SOURCE', 'EXTERNAL_ID', 'FETCHED_AT'])
    UNION ALL
    SELECT 'raw_metrics_snapshots',
           unnest(['SOURCE', 'EXTERNAL_ID', 'FETCHED_AT', 'VIEW_COUNT', 'LIKE_COUNT', 'COMMENT_COUNT', 'SHARE_COUNT'])
    UNION ALL
    SELECT 'channel_watchlist', unnest(['CHANNEL_HANDLE', 'CHANNEL_ID', 'CHANNEL_NAME'])
), actual(table_name, column_name) AS (
    SELECT 'raw_content', upper(column_name) FROM (DESCRIBE raw_content)
    UNION ALL SELECT 'raw_metrics_snapshots', upper(column_name) FROM (DESCRIBE raw_metrics_snapshots)
    UNION ALL SELECT 'channel_watchlist', upper(column_name) FROM (DESCRIBE channel_watchlist)
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT *, 'unexpected' FROM (FROM actual EXCEPT FROM expected)
"""
