"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), sized_items AS (
    SELECT *, CASE WHEN len(words) BETWEEN 3 AND 5 THEN len(words) ELSE 5 END AS width FROM items WHERE len(words) > 0
), item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS size
    FROM (
        SELECT DISTINCT item_id, words, array_to_string(words[start:start + width - 1], ' ') AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - width + 1, 1))) AS start FROM sized_items)
    )
), texts AS (
    SELECT doc_id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), text_shingles AS (
    SELECT DISTINCT doc_id, version, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN generate_series(1, greatest(len(words) - width + 1, 1))
    ]) AS shingle
    FROM texts, (SELECT DISTINCT width FROM sized_items)
)
SELECT doc_id, item_id, count(*) / size AS containment
FROM text_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, version, item_id, words, size
HAVING 5 * count(*) >= 4 * size
"""
