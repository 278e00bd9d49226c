-- uses: claim_deliveries, notice_deliveries, payment_deliveries, policy_deliveries
-- uses: vehicle_deliveries
SELECT *, CASE
    WHEN column_name = 'year' AND regexp_full_match(raw_value, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN 'overflow'
    WHEN column_name LIKE '%amount' AND regexp_full_match(
        raw_value, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*'
    ) THEN 'overflow'
    ELSE 'malformed' END AS problem
FROM (
    SELECT 'raw_claims', claim_id, 'claim_amount', claim_amount
    FROM claim_deliveries WHERE is_kept AND claim_amount_read IS NULL
    UNION ALL
    SELECT 'raw_claims', claim_id, 'claim_date', claim_date
    FROM claim_deliveries WHERE is_kept AND claim_date_clean IS NULL
    UNION ALL
    SELECT 'raw_fnol', event_id, 'event_time', event_time
    FROM notice_deliveries WHERE is_kept AND event_time_clean IS NULL
    UNION ALL
    SELECT 'raw_payments', payment_id, 'amount', amount
    FROM payment_deliveries WHERE is_kept AND amount_read IS NULL
    UNION ALL
    SELECT 'raw_policies', policy_id, 'premium_amount', premium_amount
    FROM policy_deliveries WHERE is_kept AND premium_read IS NULL
    UNION ALL
    SELECT 'raw_policies', policy_id, 'last_updated', last_updated
    FROM policy_deliveries WHERE is_kept AND last_updated_clean IS NULL
    UNION ALL
    SELECT 'raw_vehicles', vehicle_id, 'year', year
    FROM vehicle_deliveries WHERE is_kept AND year_read IS NULL
) unread (table_name, record_id, column_name, raw_value)
WHERE raw_value IS NOT NULL
