-- uses: gold_customer_masked, policy_records
SELECT customer_id, customer_name, state, risk_category, count(policy_id) AS total_policies,
    coalesce(sum(premium), 0)::DECIMAL(20, 2) AS total_premium,
    coalesce(sum(claims), 0)::BIGINT AS total_claims,
    coalesce(sum(settled), 0)::BIGINT AS settled_claims,
    coalesce(sum(claimed), 0)::DECIMAL(22, 2) AS total_claim_amount,
    max(last_claim_date) AS last_claim_date
FROM gold_customer_masked LEFT JOIN policy_records USING (customer_id)
GROUP BY ALL
