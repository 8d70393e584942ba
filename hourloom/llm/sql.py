"""Brute-force DuckDB SQL reference implementations of the corpus queries with exact results."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc AS a, y.doc AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes sa ON sa.doc = a JOIN sizes sb ON sb.doc = b
    WHERE 100 * shared >= 85 * (sa.size + sb.size - shared)
), reachable(doc, other) AS (
    SELECT doc, doc FROM docs UNION SELECT doc, b FROM reachable JOIN links ON a = other
), components AS (
    SELECT reachable.doc, min(doc_id) AS component_id
    FROM reachable JOIN docs ON docs.doc = other GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN components USING (doc) LEFT JOIN sizes USING (doc)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all({_ASCII_LOWER}, {_ALPHANUMERIC_WORD}) AS words
    FROM documents
), phrases AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS phrase
    FROM (
        SELECT item_id, regexp_extract_all({_ASCII_LOWER}, {_ALPHANUMERIC_WORD}) AS words
        FROM benchmark
    ) WHERE len(words) > 0
), windows AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM windows JOIN phrases USING (width, phrase)
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

PASSAGE_REMOVALS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
    FROM documents
), positions AS (
    SELECT doc, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word, unnest([
        array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)
    ]) AS passage
    FROM docs
), judged AS (
    SELECT doc, place, word,
        bool_or(recurs) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM positions)
), remains AS (
    SELECT doc, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN remains USING (doc)
"""
