"""Equivalent queries in plain DuckDB SQL, run against views with the same names as the tables."""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
_WORDS = (
    "regexp_extract_all("
    + _LOWER_CASE.format("coalesce(text, '')")
    + r", '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

COMMON_LINE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts),
keyed AS (SELECT *, {_LOWER_CASE.format(_STRIPPED_LINE)} AS key FROM lines),
common AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, words[place:place + 12] AS words
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place FROM items)
    WHERE len(words) > 0
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM places
),
runs AS (
    SELECT doc_id, place, words[1:width] AS words
    FROM ahead, (SELECT DISTINCT len(words) AS width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + len(words))) AS hit
        FROM runs JOIN windows USING (words)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
