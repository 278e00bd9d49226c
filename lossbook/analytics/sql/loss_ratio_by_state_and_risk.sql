-- uses: policy_records, silver_customers
WITH segments AS (
    SELECT ['state_risk', 'state', 'risk', 'all'][grouping(state_clean, risk_category) + 1]
            AS group_level,
        state_clean AS customer_state, risk_category, count(*) AS total_policies,
        count(*) FILTER (claims > 0) AS policies_with_claims,
        sum(premium)::DECIMAL(20, 2) AS total_premium, sum(claims)::BIGINT AS total_claims,
        sum(claimed)::DECIMAL(22, 2) AS total_claim_amount
    FROM policy_records LEFT JOIN silver_customers USING (customer_id)
    GROUP BY CUBE (state_clean, risk_category)
    HAVING count(*) > 0
)
SELECT *,
    (CASE WHEN total_premium > 0
        THEN (
            (total_claim_amount * 20000 + sign(total_claim_amount) * total_premium) * 100
        )::HUGEINT // (total_premium * 200)::HUGEINT
        ELSE 0
    END::DECIMAL(27, 0) * 0.0001)::DECIMAL(27, 4) AS loss_ratio
FROM segments
