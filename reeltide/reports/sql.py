"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the two sets of results."""

from reeltide.channels.sql import RESOLVE_CHANNEL_HANDLES
from reeltide.functions.sql import (
    SPACE,
    valid_json_object_sql,
    host,
    integer,
    url_parameter_sql,
    time,
)
from reeltide.mart.sql import BUILD_ENGAGEMENT_MART, STAGE_VIDEOS
from reeltide.metrics.sql import VIEW_DELTAS
from reeltide.plans.sql import FETCHED_CANDIDATES
from reeltide.sources.sql import FLATTEN_API_PAGES, LISTING_QUERIES

_VIDEO_DOCUMENTS = f"""
SELECT external_id AS video_id, {valid_json_object_sql("payload")} AS doc FROM raw_content WHERE source = 'youtube'
"""

_VIDEO_TAGS = f"""
SELECT DISTINCT video_id, trim(lower(written), ' ') AS tag
FROM (SELECT video_id, unnest(tags) AS written FROM ({STAGE_VIDEOS})) WHERE tag <> ''
"""

TOP_TRENDING_PER_CATEGORY = f"""
SELECT category_id, content_type,
       CAST(row_number() OVER (PARTITION BY category_id, content_type ORDER BY views_per_hour DESC, video_id)
            AS INTEGER) AS place,
       video_id, title, views_per_hour, trending_reason
FROM ({BUILD_ENGAGEMENT_MART}) WHERE is_trending
QUALIFY place <= 10
"""

TOPIC_MOMENTUM = f"""
SELECT topic, count(*) AS n_videos, count(*) FILTER (is_trending) AS n_trending, count(delta_views_24h) AS n_tracked,
       coalesce(sum(delta_views_24h), 0)::BIGINT AS gained_24h, coalesce(sum(delta_views_48h), 0)::BIGINT AS gained_48h,
       first(video_id ORDER BY delta_views_24h DESC, video_id) FILTER (delta_views_24h IS NOT NULL) AS top_video_id
FROM (SELECT DISTINCT video_id, is_trending, unnest(detected_topics) AS topic FROM ({BUILD_ENGAGEMENT_MART}))
LEFT JOIN ({VIEW_DELTAS}) ON external_id = video_id
WHERE topic IS NOT NULL
GROUP BY topic
"""

POSTING_TIME_PERFORMANCE = f"""
SELECT content_type, day_of_week, hour_of_day, count(*) AS n_videos, avg(engagement_ratio_raw) AS mean_engagement,
       median(views_per_hour) AS median_views_per_hour, count(*) FILTER (is_trending) / count(*) AS trending_share
FROM ({BUILD_ENGAGEMENT_MART}) WHERE published_at IS NOT NULL
GROUP BY ALL
"""

TITLE_SIGNAL_LIFT = f"""
SELECT content_type, signal_name, count(*) FILTER (flag) AS n_with, count(*) FILTER (NOT flag) AS n_without,
       avg(engagement_ratio_raw) FILTER (flag) AS mean_with,
       avg(engagement_ratio_raw) FILTER (NOT flag) AS mean_without,
       mean_with / nullif(mean_without, 0) AS lift
FROM ({BUILD_ENGAGEMENT_MART})
UNPIVOT (flag FOR signal_name IN (
    title_has_numbers, has_question_mark, has_personal_pronouns, has_emotional_words, has_negative_words,
    has_urgency_words, has_clickbait_phrases))
WHERE view_count > 0
GROUP BY content_type, signal_name
"""

COMPETITOR_SCORECARD = f"""
SELECT handle, channel_id, count(video_id) AS n_videos, count(*) FILTER (is_short) AS n_shorts,
       count(*) FILTER (is_trending) AS n_trending, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       CASE WHEN total_views > 0 THEN (sum(like_count) + sum(comment_count)) / total_views END AS engagement,
       coalesce(sum(delta_views_24h), 0)::BIGINT AS gained_24h, max(published_at) AS last_published_at
FROM ({RESOLVE_CHANNEL_HANDLES})
LEFT JOIN ({BUILD_ENGAGEMENT_MART}) USING (channel_id)
LEFT JOIN ({VIEW_DELTAS}) ON external_id = video_id
GROUP BY handle, channel_id
"""

SEARCH_VIDEOS = f"""
WITH videos AS (
    SELECT video_id, doc ->> '$.snippet.title' AS title, {time("doc ->> '$.snippet.publishedAt'")} AS published_at,
           lower(concat(title, ' ', doc ->> '$.snippet.description')) AS text
    FROM ({_VIDEO_DOCUMENTS})
    WHERE (doc ->> '$._filter_metadata.detected_language') = 'en'
      AND published_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT query_text,
       CAST(row_number() OVER (PARTITION BY query_text ORDER BY published_at DESC, video_id) AS INTEGER) AS result_no,
       video_id, title, published_at
FROM videos
JOIN (SELECT DISTINCT entry AS query_text FROM gate_lists WHERE list_name = 'niche_topics' AND entry <> '')
  ON contains(text, lower(query_text))
QUALIFY result_no <= 100
"""

DESCRIPTION_LINK_CAMPAIGNS = f"""
WITH pieces AS (
    SELECT video_id, coalesce({integer("doc ->> '$.statistics.viewCount'")}, 0) AS views,
           unnest(string_split_regex(doc ->> '$.snippet.description', '{SPACE}')) AS link
    FROM ({_VIDEO_DOCUMENTS})
), per_video AS (
    SELECT video_id, views, {host("link")} AS host, {url_parameter_sql("link", "utm_source")} AS utm_source,
           {url_parameter_sql("link", "utm_medium")} AS utm_medium, {url_parameter_sql("link", "utm_campaign")} AS utm_campaign,
           count(*) AS links
    FROM pieces WHERE regexp_matches(link, '^(http|https|android-app)://')
    GROUP BY ALL
)
SELECT host, utm_source, utm_medium, utm_campaign,
       sum(links)::BIGINT AS n_links, count(*) AS n_videos, sum(views)::BIGINT AS total_views
FROM per_video GROUP BY ALL
"""

FREQUENT_TAGS = f"""
SELECT tag, count(*) AS est_videos FROM ({_VIDEO_TAGS})
GROUP BY tag HAVING 100 * count(*) >= (SELECT count(*) FROM raw_content WHERE source = 'youtube')
"""

TAG_NICHES = f"""
WITH RECURSIVE uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n_videos FROM ({_VIDEO_TAGS})
), links AS (
    SELECT a.tag AS one, b.tag AS other
    FROM uses AS a JOIN uses AS b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.n_videos, b.n_videos
    HAVING count(*) >= 2 AND 5 * count(*) >= a.n_videos + b.n_videos - count(*)
), reachable AS (
    SELECT DISTINCT tag, n_videos, tag AS reached FROM uses
    UNION
    SELECT tag, n_videos, other FROM reachable JOIN links ON one = reached
)
SELECT tag, n_videos, min(reached) AS niche, count(*) AS niche_size FROM reachable GROUP BY ALL
"""

_ANSWERED_PAGE = "http_status = 200 AND json_valid(body)"

_API_CALLS = f"""
SELECT first(run_id ORDER BY requested_at, attempt) AS run_id, min(requested_at) AS started_at,
       timezone('Australia/Melbourne', started_at)::DATE AS quota_day,
       first(cost ORDER BY requested_at, attempt) AS price, if(bool_or(answered), price, 0) AS units
FROM (
    SELECT concat_ws('/', run_id, program, query_rank, page_no) AS call, page_id AS attempt, run_id, requested_at,
           {_ANSWERED_PAGE} AS answered, if(program = 'keywords', 100, 1) AS cost
    FROM api_pages
    UNION ALL
    SELECT call_id::VARCHAR, request_id, run_id, requested_at, http_status = 200,
           CASE endpoint WHEN 'search.list' THEN 100 WHEN 'captions.list' THEN 50 ELSE 1 END
    FROM api_requests)
GROUP BY call
"""

DAILY_QUOTA_USAGE = f"""
SELECT quota_day, count(*) AS n_calls, sum(units)::BIGINT AS units_used, sum(price - units)::BIGINT AS units_refunded,
       greatest(10000 - units_used, 0) AS units_left
FROM ({_API_CALLS})
GROUP BY quota_day
"""

RUN_BUDGET_CHECK = f"""
WITH calls AS ({_API_CALLS}), runs AS (
    SELECT run_id, min(requested_at) AS started_at, timezone('Australia/Melbourne', started_at)::DATE AS quota_day,
           count(DISTINCT query_rank) FILTER (program = 'keywords') AS k,
           count(DISTINCT query_rank) FILTER (program = 'competitors') AS c,
           count(DISTINCT query_rank) FILTER (program = 'trending') AS t
    FROM api_pages GROUP BY run_id
), charged AS (
    SELECT *, (SELECT sum(units) FROM calls WHERE quota_day = r.quota_day AND started_at < r.started_at) AS spent,
           (SELECT sum(units) FROM calls WHERE run_id = r.run_id)::BIGINT AS units_used
    FROM runs AS r
)
SELECT run_id, started_at, 200 * k + 3 * c + 2 * t + greatest(1, 2 * (k + c + t)) AS estimated_units,
       greatest(10000 - coalesce(spent, 0), 0)::BIGINT AS units_left_before,
       units_left_before >= estimated_units AS will_fit, units_used
FROM charged
"""

QUERY_YIELD = f"""
WITH spent AS (
    SELECT program, l.query_text, if(program = 'keywords', 100, 1)
           * count(DISTINCT (run_id, query_rank, page_no)) FILTER ({_ANSWERED_PAGE}) AS units
    FROM api_pages JOIN ({LISTING_QUERIES}) AS l USING (run_id, program, query_rank)
    GROUP BY program, l.query_text
), found AS (
    SELECT * FROM ({FETCHED_CANDIDATES}) JOIN ({LISTING_QUERIES}) USING (run_id, program, query_rank)
)
SELECT program, query_text, units, count(video_id) AS n_fetched, count(*) FILTER (is_relevant) AS n_relevant,
       units / nullif(n_relevant, 0) AS units_per_relevant
FROM spent LEFT JOIN found USING (program, query_text)
GROUP BY program, query_text, units
"""

POPULAR_CHART_STAYS = f"""
WITH listed AS (
    SELECT run_id, query_rank, video_id,
           row_number() OVER (PARTITION BY run_id, query_rank ORDER BY min([page_no, item_no])) AS place
    FROM ({FLATTEN_API_PAGES}) WHERE program = 'trending' GROUP BY run_id, query_rank, video_id
), polls AS (
    SELECT *, row_number() OVER in_order AS poll_no, lead(polled_at) OVER in_order AS next_at
    FROM (
        SELECT run_id, query_rank, upper(first(query_text ORDER BY page_id)) AS region, min(requested_at) AS polled_at
        FROM api_pages SEMI JOIN listed USING (run_id, query_rank) WHERE program = 'trending' GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY region ORDER BY polled_at, run_id, query_rank)
), entries AS (
    SELECT *, lag(poll_no) OVER (PARTITION BY region, video_id ORDER BY poll_no) IS DISTINCT FROM poll_no - 1 AS enters
    FROM listed JOIN polls USING (run_id, query_rank)
)
SELECT region, video_id, stay_no, min(polled_at) AS entered_at, max(polled_at) AS last_seen_at,
       last(next_at ORDER BY poll_no) AS left_at, count(*) AS n_polls, min(place)::INTEGER AS best_place
FROM (SELECT *, (count_if(enters) OVER (PARTITION BY region, video_id ORDER BY poll_no))::INT AS stay_no FROM entries)
GROUP BY ALL
"""
