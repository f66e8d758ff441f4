"""Brute-force DuckDB equivalents of the SQL-expressible `queries`, used as test references."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), in_common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM in_common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.size + other.size - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY 1, 2
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""
