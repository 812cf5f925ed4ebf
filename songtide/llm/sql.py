"""Brute-force DuckDB SQL reference implementations of the exact and near-duplicate queries."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), followed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM followed WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlaps_of_pairs
    JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
