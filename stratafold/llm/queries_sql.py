"""Brute-force reference implementations of two corpus queries in DuckDB SQL."""

import string

_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(w) - 3, 2)),
                                 lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member),
degrees AS (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id)
SELECT doc_id, min(member) AS class_id, coalesce(min(n_links), 0) AS n_links
FROM reached LEFT JOIN degrees USING (doc_id) GROUP BY doc_id
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item, unnest(list_transform(range(1, len(w) - n + 2),
                                       lambda i: array_to_string(w[i:i + n - 1], ' '))) AS run
    FROM items WHERE n > 0),
text_windows AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS place,
           unnest(list_transform(range(1, len(w) - n + 2),
                                 lambda i: array_to_string(w[i:i + n - 1], ' '))) AS run
    FROM texts JOIN (SELECT DISTINCT n FROM items WHERE n > 0) ON n <= len(w)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS hit
    FROM text_windows JOIN item_windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
