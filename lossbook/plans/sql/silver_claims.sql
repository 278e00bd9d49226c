-- Without the processing time.
-- uses: claim_deliveries
SELECT claim_id, policy_id, claim_amount_clean, claim_status, claim_date_clean
FROM claim_deliveries
WHERE is_kept
