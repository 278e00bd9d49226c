-- uses: claim_deliveries, silver_policies
WITH running AS (
    SELECT policy_id, claim_id, arrived_at::TIMESTAMP AS alerted_at,
        count(*) OVER so_far AS claims_so_far,
        (sum(claim_amount_clean) OVER so_far)::DECIMAL(22, 2) AS amount_so_far,
        premium_amount_clean AS premium_amount
    FROM claim_deliveries JOIN silver_policies USING (policy_id)
    WHERE is_kept AND premium_amount_clean > 0
    WINDOW so_far AS (PARTITION BY policy_id ORDER BY arrived_at, line_id)
)
SELECT * FROM running
WHERE amount_so_far > premium_amount
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY claims_so_far) = 1
