-- uses: claim_deliveries, notice_deliveries, payment_deliveries, policy_deliveries
-- uses: vehicle_deliveries
SELECT * REPLACE (arrived_at::TIMESTAMP AS arrived_at)
FROM (
    SELECT 'silver_claims', claim_id, 'valid_claim_amount', claim_amount, line_id, arrived_at
    FROM claim_deliveries WHERE is_kept AND claim_amount_clean < 0
    UNION ALL
    SELECT 'silver_fnol', event_id, 'valid_event_time', event_time, line_id, arrived_at
    FROM notice_deliveries WHERE is_kept AND event_time_clean IS NULL
    UNION ALL
    SELECT 'silver_payments', payment_id, 'valid_amount', amount, line_id, arrived_at
    FROM payment_deliveries WHERE is_kept AND amount_clean < 0
    UNION ALL
    SELECT 'silver_policies', policy_id, 'valid_premium', premium_amount, line_id, arrived_at
    FROM policy_deliveries WHERE is_kept AND premium_amount_clean < 0
    UNION ALL
    SELECT 'silver_vehicles', vehicle_id, 'valid_year', year, line_id, arrived_at
    FROM vehicle_deliveries WHERE is_kept AND year_clean NOT BETWEEN 1900 AND 2030
) failures (dataset, record_id, rule, raw_value, line_id, arrived_at)
