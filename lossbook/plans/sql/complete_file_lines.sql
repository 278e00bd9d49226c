-- The routed lines of the files whose header has all of their feed's columns.
-- nests: routed_lines as all_lines
SELECT * FROM all_lines
WHERE list_has_all(header, CASE feed
    WHEN 'claims' THEN ['claim_id', 'policy_id', 'claim_amount', 'claim_status', 'claim_date']
    WHEN 'customers' THEN ['customer_id', 'name', 'city', 'state', 'risk_category']
    WHEN 'fnol' THEN ['event_id', 'event_time', 'event_type', 'description']
    WHEN 'payments' THEN ['payment_id', 'amount']
    WHEN 'policies' THEN ['policy_id', 'customer_id', 'premium_amount', 'status', 'last_updated']
    WHEN 'vehicles' THEN ['vehicle_id', 'vehicle_type', 'brand', 'model', 'year']
END)
