-- uses: quality_failed_rows
WITH raw (dataset, id, is_keyless, arrived_at, line_id) AS (
    SELECT 'silver_claims', claim_id, claim_id IS NULL OR policy_id IS NULL, arrived_at, line_id
    FROM raw_claims
    UNION ALL
    SELECT 'silver_customers', customer_id, customer_id IS NULL, arrived_at, line_id
    FROM raw_customers
    UNION ALL
    SELECT 'silver_fnol', event_id, event_id IS NULL, arrived_at, line_id FROM raw_fnol
    UNION ALL
    SELECT 'silver_payments', payment_id, payment_id IS NULL, arrived_at, line_id FROM raw_payments
    UNION ALL
    SELECT 'silver_policies', policy_id, policy_id IS NULL OR customer_id IS NULL, arrived_at,
        line_id
    FROM raw_policies
    UNION ALL
    SELECT 'silver_vehicles', vehicle_id, vehicle_id IS NULL, arrived_at, line_id FROM raw_vehicles
), events AS (
    SELECT dataset, arrived_at, CASE
        WHEN is_keyless THEN 'keyless'
        WHEN row_number() OVER (
            PARTITION BY dataset, id, is_keyless ORDER BY arrived_at, line_id
        ) = 1 THEN 'added'
        ELSE 'repeated' END AS kind
    FROM raw
    UNION ALL
    SELECT dataset, arrived_at, 'failing' FROM quality_failed_rows
), runs AS (
    SELECT 'silver_' || feed AS dataset, unnest([1, 2, 3]) AS run_no
    FROM unnest(['claims', 'customers', 'fnol', 'payments', 'policies', 'vehicles']) feeds (feed)
)
SELECT r.dataset, run_no,
    count(*) FILTER (kind <> 'failing') AS rows_read,
    count(*) FILTER (kind = 'keyless') AS rows_keyless,
    count(*) FILTER (kind = 'repeated') AS rows_repeated,
    count(*) FILTER (kind = 'added') AS rows_added,
    count(*) FILTER (kind = 'failing') AS rows_failing
FROM runs r LEFT JOIN events e ON e.dataset = r.dataset
    AND run_no = CASE WHEN arrived_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END
GROUP BY ALL
