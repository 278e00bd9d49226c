-- Each policy of the fact once; a known attribute beats null.
-- uses: fact_claims
SELECT policy_id, max(policy_status) AS policy_status, max(risk_category) AS risk_category,
    max(premium_amount) AS premium, sum(claim_amount) AS claimed
FROM fact_claims
GROUP BY ALL
