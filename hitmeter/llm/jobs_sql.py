"""Brute-force DuckDB reference queries for the `jobs` that can be expressed in plain SQL."""

EXACT_NEIGHBOURS = """
WITH stepped AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM stepped AS query JOIN stepped AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

URL_VERDICTS = """
WITH located AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites (verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
spam (place, part) AS (
    VALUES (1, 'casino'), (2, '-bets.'), (3, '-pills.'), (4, '.adult-x'), (5, 'porn'),
           (6, '.ads.'), (7, '.ads-'), (8, '.spam-')
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, if(part IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, '*' || part || '**', NULL) AS spam_pattern
FROM located
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN spam ON contains('.' || host, part)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(site || prefix) DESC, place) = 1
"""
