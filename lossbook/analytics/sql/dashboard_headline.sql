-- uses: fact_claims
WITH periods AS (
    SELECT CASE grouping(claim_year, claim_quarter, claim_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
        END AS period_level,
        claim_year, claim_quarter, claim_month, count(*) AS n, sum(claim_amount) AS s,
        count(*) FILTER (claim_status = 'SETTLED') AS settled,
        count(DISTINCT customer_id) FILTER (risk_category = 'HIGH') AS high_risk_customers
    FROM fact_claims
    GROUP BY ROLLUP (claim_year, claim_quarter, claim_month)
    HAVING count(*) > 0
)
SELECT period_level, claim_year, claim_quarter, claim_month, n AS total_claims,
    (((s * 2000000)::HUGEINT + sign(s) * n) // (2 * n))::DECIMAL(16, 0) * 0.000001
        AS avg_claim_amount,
    ((settled * 20000 + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS settlement_rate_pct,
    high_risk_customers
FROM periods
