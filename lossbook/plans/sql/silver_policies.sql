-- Without the processing time.
-- uses: policy_deliveries
SELECT policy_id, customer_id, premium_amount_clean, status, last_updated_clean
FROM policy_deliveries
WHERE is_kept
