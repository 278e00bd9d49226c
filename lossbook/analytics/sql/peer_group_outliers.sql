-- uses: fact_claims
WITH measured AS (
    SELECT *, sum(claim_amount) OVER peers AS s, count(*) OVER peers AS n,
        nullif(stddev_samp(claim_amount) OVER peers, 0) AS deviation
    FROM fact_claims
    WINDOW peers AS (PARTITION BY customer_state, risk_category)
)
SELECT claim_id, customer_state, risk_category, claim_amount, n AS peer_claims,
    (((s * 2000000)::HUGEINT + sign(s) * n) // (2 * n))::DECIMAL(16, 0) * 0.000001 AS peer_mean,
    (claim_amount - peer_mean)::DOUBLE / deviation AS z_score,
    CASE WHEN z_score > 3 THEN 'high' ELSE 'medium' END AS outlier_category
FROM measured
WHERE z_score > 2
