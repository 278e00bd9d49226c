-- uses: silver_claims, silver_customers, silver_fnol, silver_payments, silver_policies
-- uses: silver_vehicles
SELECT dataset, unnest(rules) AS rule, unnest(passes) AS passed, n - unnest(passes) AS failed
FROM (
    SELECT 'silver_claims', count(*), ['valid_claim_id', 'valid_policy_id', 'valid_claim_amount'],
        [count(claim_id), count(policy_id), count(*) FILTER (claim_amount_clean >= 0)]
    FROM silver_claims
    UNION ALL
    SELECT 'silver_customers', count(*), ['valid_customer_id', 'valid_name'],
        [count(customer_id), count(name_clean)]
    FROM silver_customers
    UNION ALL
    SELECT 'silver_fnol', count(*), ['valid_event_id', 'valid_event_time'],
        [count(event_id), count(event_time_clean)]
    FROM silver_fnol
    UNION ALL
    SELECT 'silver_payments', count(*), ['valid_payment_id', 'valid_amount'],
        [count(payment_id), count(*) FILTER (amount_clean >= 0)]
    FROM silver_payments
    UNION ALL
    SELECT 'silver_policies', count(*), ['valid_policy_id', 'valid_customer_id', 'valid_premium'],
        [count(policy_id), count(customer_id), count(*) FILTER (premium_amount_clean >= 0)]
    FROM silver_policies
    UNION ALL
    SELECT 'silver_vehicles', count(*), ['valid_vehicle_id', 'valid_year'],
        [count(vehicle_id), count(*) FILTER (year_clean BETWEEN 1900 AND 2030)]
    FROM silver_vehicles
) counts (dataset, n, rules, passes)
