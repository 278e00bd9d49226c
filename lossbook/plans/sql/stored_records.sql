-- Every silver and fact row of the landed files, as JSON.
-- uses: landed_claims as raw_claims, landed_customers as raw_customers, landed_fnol as raw_fnol
-- uses: landed_payments as raw_payments, landed_policies as raw_policies
-- uses: landed_vehicles as raw_vehicles, silver_fnol, silver_payments, silver_vehicles, fact_claims
SELECT 'fact_claims' AS dataset, claim_id AS record_id, to_json(t) AS record FROM fact_claims t
UNION ALL SELECT 'silver_claims', claim_id, to_json(t) FROM silver_claims t
UNION ALL SELECT 'silver_customers', customer_id, to_json(t) FROM silver_customers t
UNION ALL SELECT 'silver_fnol', event_id, to_json(t) FROM silver_fnol t
UNION ALL SELECT 'silver_payments', payment_id, to_json(t) FROM silver_payments t
UNION ALL SELECT 'silver_policies', policy_id, to_json(t) FROM silver_policies t
UNION ALL SELECT 'silver_vehicles', vehicle_id, to_json(t) FROM silver_vehicles t
