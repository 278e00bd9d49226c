-- uses: claim_deliveries
SELECT claim_id, policy_id, claim_amount_clean, claim_status, claim_date_clean,
    count(DISTINCT line_id) OVER claim AS deliveries,
    (min(arrived_at) OVER claim)::TIMESTAMP AS first_arrived_at,
    arrived_at::TIMESTAMP AS last_arrived_at
FROM claim_deliveries
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (claim ORDER BY arrived_at DESC, line_id DESC) = 1
