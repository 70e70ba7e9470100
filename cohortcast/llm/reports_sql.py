"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

NEAREST_VECTORS = """
    WITH usable AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score::BIGINT AS score
    FROM scored
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 5
"""

URL_VERDICTS = r"""
    WITH sites(verdict, host, path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
               ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
               ('block', 'net', '/fr/')
    ), parsed AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), matched AS (
        SELECT p.page_id, p.host, p.path,
               arg_max(s.host || s.path, len(s.host || s.path)) AS rule,
               arg_max(s.verdict, len(s.host || s.path)) AS verdict
        FROM parsed p LEFT JOIN sites s
          ON ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
        GROUP BY ALL
    ), fallen_back AS (
        SELECT *, CASE WHEN rule IS NOT NULL THEN NULL
                       WHEN host = '' THEN if(path = '', '', '/**')
                       ELSE coalesce(
                           ['*' || word || '**' FOR word
                            IN ['ads-track', 'adult-', '-bets', 'casino', '-pills', 'spam-']
                            IF contains(host, word)][1],
                           ['*/**.' || ending FOR ending
                            IN ['css', 'exe', 'gif', 'jpg', 'js', 'png', 'zip']
                            IF ends_with(path, '.' || ending)][1])
                  END AS fallback_rule
        FROM matched
    )
    SELECT page_id, host, path, rule,
           coalesce(verdict, if(fallback_rule IS NULL, 'allow', 'block')) AS verdict, fallback_rule
    FROM fallen_back
"""
