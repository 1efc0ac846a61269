"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(
        regexp_extract_all(body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Z0-9+/_.=-]+)', 2),
        lambda value: length(value) >= 12)) AS n_assign,
    len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda value: length(value) >= 18)) AS n_access,
    len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda value: length(value) >= 16)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id)::INT
        AS rank,
    c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""
