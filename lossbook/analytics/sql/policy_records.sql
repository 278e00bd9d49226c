-- Every silver policy with the record of its claims.
-- uses: silver_policies, silver_claims
SELECT policy_id, customer_id, premium_amount_clean AS premium, count(claim_id) AS claims,
    count(*) FILTER (claim_status = 'SETTLED') AS settled,
    coalesce(sum(claim_amount_clean), 0) AS claimed, max(claim_date_clean) AS last_claim_date
FROM silver_policies LEFT JOIN silver_claims USING (policy_id)
GROUP BY ALL
