"""Independent DuckDB SQL reference implementations of this package's queries. Tests compare the results."""

from reeltide.functions.sql import SPACE, valid_json_object_sql
from reeltide.sources.sql import LATEST_VIDEO_RECORDS


def _entries(list_name: str) -> str:
    return f"(SELECT entry FROM gate_lists WHERE list_name = '{list_name}')"


DETECT_LANGUAGE_STOPWORDS = f"""
SELECT fetch_id, video_id,
       CASE WHEN list_has_any(
                     string_split_regex(lower(concat(snippet.title, ' ', snippet.description)), '{SPACE}'),
                     ['the', 'and', 'or', 'is', 'are', 'was', 'were', 'to', 'in', 'on', 'at'])
            THEN 'en' ELSE 'unknown' END AS detected_language,
       detected_language = 'en' AS language_ok
FROM video_resources
"""

GATE_CATEGORIES = f"""
SELECT *,
       category_name NOT IN {_entries("denied_categories")}
       AND (category_name IN {_entries("allowed_categories")} OR NOT EXISTS {_entries("allowed_categories")})
           AS category_ok
FROM (
    SELECT fetch_id, v.snippet.categoryId AS category_id, coalesce(c.category_name, 'Unknown') AS category_name
    FROM video_resources AS v LEFT JOIN video_categories AS c ON c.category_id = nullif(v.snippet.categoryId, ''))
"""

LABEL_TOPICS = f"""
WITH texts AS (
    SELECT fetch_id, video_id, lower(concat(snippet.title, ' ' || nullif(snippet.description, ''))) AS text
    FROM video_resources
), words AS (
    SELECT *, len(list_filter(string_split_regex(keyword, '{SPACE}'), lambda word: word <> '')) AS n_words
    FROM (SELECT DISTINCT topic, topic_rank, unnest(keywords) AS keyword FROM topic_keywords)
), scored AS (
    SELECT fetch_id, topic, topic_rank, topic IN {_entries("required_topics")} AS required,
           sum(CASE WHEN n_words = 1 THEN 1 ELSE 2 * n_words END)::INTEGER AS score
    FROM texts JOIN words ON n_words > 0 AND contains(text, keyword)
    GROUP BY fetch_id, topic, topic_rank
), listed AS (
    SELECT fetch_id, bool_or(required) AS required,
           list(topic ORDER BY score DESC, topic_rank, topic) AS topics, list(score ORDER BY score DESC) AS points
    FROM scored GROUP BY fetch_id
)
SELECT fetch_id, video_id, coalesce(topics, []) AS labels, coalesce(points, []) AS scores,
       coalesce(required, false) AS topics_ok
FROM texts LEFT JOIN listed USING (fetch_id)
"""

GATE_VIDEOS = f"""
SELECT fetch_id, v.video_id, coalesce(v.snippet.title, '') <> '' AS has_title, detected_language, language_ok,
       category_name, category_ok, labels AS detected_topics, topics_ok,
       regexp_matches(lower(coalesce(v.snippet.defaultAudioLanguage, '')), '^(en|zxx$|$)') AS audio_language_ok,
       has_title AND language_ok AND category_ok AND topics_ok AND audio_language_ok AS is_relevant
FROM video_resources AS v
JOIN ({DETECT_LANGUAGE_STOPWORDS}) USING (fetch_id)
JOIN ({GATE_CATEGORIES}) USING (fetch_id)
JOIN ({LABEL_TOPICS}) USING (fetch_id)
"""

GATE_STATISTICS = f"""
SELECT run_id, count(*) AS total,
       count(*) FILTER (has_title AND NOT language_ok) AS language_filtered,
       count(*) FILTER (has_title AND NOT category_ok) AS category_filtered,
       count(*) FILTER (has_title AND NOT topics_ok) AS topic_filtered,
       count(*) FILTER (is_relevant) AS passed,
       100 * passed / total AS pass_pct
FROM video_resources JOIN ({GATE_VIDEOS}) USING (fetch_id)
GROUP BY run_id
"""

# The CTE shadows video_resources with the stored videos, so that the same gate SQL can be reused.
REGATE_STORED_VIDEOS = f"""
WITH video_resources AS (
    SELECT id AS fetch_id, external_id AS video_id,
           {{'title': doc ->> '$.snippet.title', 'description': doc ->> '$.snippet.description',
             'categoryId': doc ->> '$.snippet.categoryId',
             'defaultAudioLanguage': doc ->> '$.snippet.defaultAudioLanguage'}} AS snippet,
           list_distinct(coalesce(doc ->> '$._filter_metadata.detected_topics[*]', [])) AS noted
    FROM (SELECT *, {valid_json_object_sql("payload")} AS doc FROM raw_content WHERE source = 'youtube')
)
SELECT g.video_id, is_relevant,
       list_where(['has_title', 'audio_language_ok', 'category_ok', 'language_ok', 'topics_ok'],
                  [NOT has_title, NOT audio_language_ok, NOT category_ok, NOT language_ok, NOT topics_ok])
           AS failed_verdicts,
       list_sort(list_filter(detected_topics, lambda topic: NOT list_contains(noted, topic))) AS topics_gained,
       list_sort(list_filter(noted, lambda topic: NOT list_contains(detected_topics, topic))) AS topics_lost
FROM ({GATE_VIDEOS}) AS g JOIN video_resources USING (fetch_id)
"""

KEYWORD_AUDIT = f"""
WITH words AS (
    SELECT * FROM (SELECT DISTINCT topic, unnest(keywords) AS keyword FROM topic_keywords)
    WHERE NOT regexp_full_match(keyword, '{SPACE}*')
), matches AS (
    SELECT topic, keyword, video_id, count(*) OVER (PARTITION BY video_id, topic) = 1 AS sole,
           EXISTS (FROM video_annotations AS a WHERE a.video_id = v.video_id) AS reviewed,
           EXISTS (FROM video_annotations AS a WHERE a.video_id = v.video_id AND a.topic = words.topic) AS confirmed
    FROM ({LATEST_VIDEO_RECORDS}) AS v
    JOIN words ON contains(lower(concat(snippet.title, ' ' || nullif(snippet.description, ''))), keyword)
)
SELECT topic, keyword, count(video_id) AS n_matched, count(*) FILTER (sole) AS n_sole,
       count(*) FILTER (reviewed) AS n_reviewed, count(*) FILTER (confirmed) AS n_confirmed,
       CASE WHEN topic IN {_entries("niche_topics")} THEN n_confirmed / nullif(n_reviewed, 0) END AS confirmed_share
FROM words LEFT JOIN matches USING (topic, keyword)
GROUP BY topic, keyword
"""
