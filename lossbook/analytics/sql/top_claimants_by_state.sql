-- uses: fact_claims
WITH claimants AS (
    SELECT customer_state, customer_id, count(*) AS total_claims, sum(claim_amount) AS amount
    FROM fact_claims
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
    (row_number() OVER (state ORDER BY amount DESC, customer_id))::INT AS state_rank,
    customer_id, total_claims, amount::DECIMAL(22, 2) AS total_claim_amount,
    CASE WHEN sum(amount) OVER state > 0 THEN amount / sum(amount) OVER state END AS state_share
FROM claimants
WINDOW state AS (PARTITION BY customer_state)
QUALIFY state_rank <= 10
