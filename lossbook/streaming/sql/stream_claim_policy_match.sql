-- uses: claim_deliveries, policy_deliveries
SELECT claim_id, c.policy_id,
    CASE WHEN p.arrived_at <= c.arrived_at THEN 'at_once'
        WHEN p.arrived_at > c.arrived_at THEN 'waited'
        ELSE 'unmatched' END AS outcome,
    if(outcome = 'at_once', c.arrived_at, p.arrived_at)::TIMESTAMP AS matched_at,
    customer_id, premium_amount_clean AS premium_amount
FROM claim_deliveries c LEFT JOIN policy_deliveries p
    ON p.policy_id = c.policy_id AND p.is_kept
    AND p.arrived_at <= c.arrived_at + INTERVAL 720 HOURS
WHERE c.is_kept
