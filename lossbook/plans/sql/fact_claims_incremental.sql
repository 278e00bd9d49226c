-- uses: claim_deliveries, policy_deliveries, customer_deliveries
WITH claims AS (
    SELECT *, TIMESTAMP '2024-07-01' AS cutover,
        CASE WHEN arrived_at < cutover THEN 1 ELSE 2 END AS run_no
    FROM claim_deliveries
    WHERE is_kept
)
SELECT c.claim_id, c.run_no, c.policy_id, c.claim_amount_clean AS claim_amount, p.customer_id,
    p.premium_amount_clean AS premium_amount, p.status AS policy_status,
    o.risk_category, o.state_clean AS customer_state
FROM claims c
LEFT JOIN policy_deliveries p
    ON p.policy_id = c.policy_id AND p.is_kept AND (c.run_no = 2 OR p.arrived_at < c.cutover)
LEFT JOIN customer_deliveries o
    ON o.customer_id = p.customer_id AND o.is_kept AND (c.run_no = 2 OR o.arrived_at < c.cutover)
