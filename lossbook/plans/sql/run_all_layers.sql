-- uses: landed_claims as raw_claims, landed_customers as raw_customers, landed_fnol as raw_fnol
-- uses: landed_payments as raw_payments, landed_policies as raw_policies
-- uses: landed_vehicles as raw_vehicles, silver_fnol, silver_payments, run_gold_layer
SELECT split_part(dataset, '_', 1) AS layer, dataset, row_count,
    amount::DECIMAL(32, 2) AS amount_total
FROM (
    SELECT 'bronze_claims', count(*), NULL FROM raw_claims
    UNION ALL SELECT 'bronze_customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze_fnol', count(*), NULL FROM raw_fnol
    UNION ALL SELECT 'bronze_payments', count(*), NULL FROM raw_payments
    UNION ALL SELECT 'bronze_policies', count(*), NULL FROM raw_policies
    UNION ALL SELECT 'bronze_vehicles', count(*), NULL FROM raw_vehicles
    UNION ALL SELECT 'silver_claims', count(*), sum(claim_amount_clean) FROM silver_claims
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_fnol', count(*), NULL FROM silver_fnol
    UNION ALL SELECT 'silver_payments', count(*), sum(amount_clean) FROM silver_payments
    UNION ALL SELECT 'silver_policies', count(*), sum(premium_amount_clean) FROM silver_policies
    UNION ALL SELECT 'silver_vehicles', count(*), NULL FROM silver_vehicles
) totals (dataset, row_count, amount)
UNION ALL
SELECT 'gold', * FROM run_gold_layer
