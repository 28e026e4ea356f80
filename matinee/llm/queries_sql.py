"""DuckDB SQL equivalents of some of the queries in :mod:`matinee.llm.queries`."""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
    FROM documents
)
WINDOW copies AS (PARTITION BY plain)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_WORDS} AS words FROM documents
), item_windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, size, unnest([
        array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark)
    WHERE size > 0
), places AS (
    SELECT doc_id, n, list(word) OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM docs)
), hits AS (
    SELECT doc_id, item, unnest(range(n, n + size)) AS word_number
    FROM (
        SELECT doc_id, n, size, array_to_string(ahead[1:size], ' ') AS passage
        FROM places, (SELECT DISTINCT size FROM item_windows)
    ) JOIN item_windows USING (size, passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word_number) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""
