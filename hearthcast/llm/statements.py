"""DuckDB reference SQL that computes the expected results of the two similarity queries by all-pairs comparison."""

_REACHABLE_CTE = """
reachable(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE
ids AS (SELECT doc_id AS id FROM documents),
words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[start:start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM words
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT one.id, two.id AS other
    FROM sized one JOIN sized two USING (shingle)
    GROUP BY one.id, two.id, one.size, two.size
    HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))
),
{_REACHABLE_CTE}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = components.id) AS n_shingles, component_id
FROM components
"""

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE
ids AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT one.id, two.id AS other
    FROM usable one JOIN usable two ON one.id != two.id
    WHERE CASE WHEN len(one.vector) = len(two.vector) THEN list_cosine_similarity(one.vector, two.vector) >= 0.9 END
),
{_REACHABLE_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""
