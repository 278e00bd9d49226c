-- uses: fact_claims
WITH RECURSIVE signed AS (
    SELECT DISTINCT customer_id, lower(trim(name, ' ')) AS n, lower(trim(city, ' ')) AS c,
        lower(trim(state, ' ')) AS s
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND n <> '' AND c <> '' AND s <> ''
), links AS (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM signed x JOIN signed y USING (n, c, s)
    WHERE a <> b
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), claims AS (
    SELECT customer_id AS b, count(*) AS claims FROM fact_claims GROUP BY ALL
)
SELECT a AS customer_id, min(b) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(claims.claims), 0)::BIGINT AS cluster_claims
FROM reach LEFT JOIN claims USING (b)
GROUP BY a
