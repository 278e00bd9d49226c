-- uses: silver_claims
WITH days AS (
    SELECT DISTINCT policy_id, claim_date_clean AS claim_date FROM silver_claims
), gaps AS (
    SELECT policy_id, claim_date, claim_amount_clean AS amount, claim_date - claim_date_clean AS gap
    FROM days JOIN silver_claims USING (policy_id)
), figures AS (
    SELECT policy_id, claim_date, count(*) FILTER (gap BETWEEN 1 AND 30) AS prior_claims_30d,
        sum(if(gap BETWEEN 1 AND 30, amount, 0))::DECIMAL(22, 2) AS prior_amount_30d,
        count(*) FILTER (gap = 0) - 1 AS same_day_claims,
        (min(gap) FILTER (gap > 0))::INT AS days_since_previous
    FROM gaps
    GROUP BY ALL
)
SELECT claim_id, f.*
FROM silver_claims c JOIN figures f ON f.policy_id = c.policy_id AND claim_date = claim_date_clean
