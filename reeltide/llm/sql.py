"""The results of the corpus reports stated in DuckDB SQL, by brute force. The tests compare the two."""

_WORDS = r"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""


def _ngrams_sql(units: str, length: int) -> str:
    """Every ``length`` consecutive ``words`` of a relation, with their ``start`` counted from 1."""
    return f"""
    SELECT doc_id, start, array_to_string(list(word) OVER ahead, chr(10)) AS content
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM {units})
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {length}
    """


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS ({_WORDS}),
shingles AS (
    SELECT doc_id, content FROM ({_ngrams_sql("texts", 5)})
    UNION SELECT doc_id, array_to_string(words, chr(10)) FROM texts WHERE len(words) BETWEEN 1 AND 4),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.content = b.content AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

DEDUPLICATED_LINE_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]([^\n]*[^\x20\x09-\x0D])?') AS words
    FROM documents),
later AS (FROM ({_ngrams_sql("texts", 2)}) QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 2)) AS line FROM later)
SELECT doc_id, len(words) AS n_lines, count(line) AS n_removed FROM texts LEFT JOIN removed USING (doc_id) GROUP BY ALL
"""

DEDUPLICATED_PASSAGES = f"""
WITH texts AS ({_WORDS}),
copied AS (FROM ({_ngrams_sql("texts", 50)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM copied),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_MEASURES = rf"""
WITH texts AS ({_WORDS}),
repeated AS (FROM ({_ngrams_sql("texts", 3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 3)) FROM repeated),
measured AS (
    SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words, len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured
"""

URL_RULINGS = """
WITH rules(ruling, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, ruling
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

INFILLING_ROUND_TRIPS = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, sha256('1:' || doc_id) AS digest,
           [('0x' || substr(digest, first, 8))::BIGINT FOR first IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS prefix,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
