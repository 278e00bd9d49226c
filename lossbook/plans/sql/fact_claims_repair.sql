-- uses: fact_claims, fact_claims_incremental
SELECT f.claim_id, CASE WHEN s.customer_id IS NULL THEN 'policy' ELSE 'customer' END AS was_missing,
    f.policy_id, f.customer_id, f.premium_amount, f.policy_status, f.risk_category,
    f.customer_name, f.city, f.customer_state
FROM fact_claims f JOIN fact_claims_incremental s USING (claim_id)
WHERE f.customer_id IS DISTINCT FROM s.customer_id
    OR f.customer_state IS DISTINCT FROM s.customer_state
