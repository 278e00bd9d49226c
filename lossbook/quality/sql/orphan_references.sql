-- uses: silver_claims, silver_policies, silver_customers
SELECT 'policy' AS missing_kind, policy_id AS missing_id, count(*) AS child_count,
    sum(claim_amount_clean)::DECIMAL(22, 2) AS child_amount,
    EXISTS (FROM raw_policies r WHERE r.policy_id = c.policy_id) AS was_delivered
FROM silver_claims c ANTI JOIN silver_policies USING (policy_id)
GROUP BY policy_id
UNION ALL
SELECT 'customer', customer_id, count(*), sum(premium_amount_clean)::DECIMAL(22, 2),
    EXISTS (FROM raw_customers r WHERE r.customer_id = p.customer_id)
FROM silver_policies p ANTI JOIN silver_customers USING (customer_id)
GROUP BY customer_id
