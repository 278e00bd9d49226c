WITH lines (table_name, record_id, names, cells, arrived_at, line_id) AS (
    SELECT 'raw_claims', claim_id, ['policy_id', 'claim_amount', 'claim_status', 'claim_date'],
        [policy_id::TEXT, claim_amount, claim_status, claim_date], arrived_at, line_id
    FROM raw_claims WHERE policy_id IS NOT NULL
    UNION
    SELECT 'raw_policies', policy_id, ['customer_id', 'premium_amount', 'status', 'last_updated'],
        [customer_id::TEXT, premium_amount, status, last_updated], arrived_at, line_id
    FROM raw_policies WHERE customer_id IS NOT NULL
    UNION
    SELECT 'raw_customers', customer_id, ['name', 'city', 'state', 'risk_category'],
        [name, city, state, risk_category], arrived_at, line_id
    FROM raw_customers
), compared AS (
    SELECT *, [names[i] FOR i IN [1, 2, 3, 4] IF cells[i] IS DISTINCT FROM firsts[i]] AS changed
    FROM (
        SELECT *, first(cells) OVER (
            PARTITION BY table_name, record_id ORDER BY arrived_at, line_id
        ) AS firsts
        FROM lines
        WHERE record_id IS NOT NULL
    )
)
SELECT table_name, record_id, count(*) AS deliveries,
    count(*) FILTER (len(changed) > 0) AS differing_deliveries,
    array_to_string(list_sort(list_distinct(flatten(list(changed)))), ',') AS changed_columns,
    max(arrived_at)::TIMESTAMP AS last_arrived_at
FROM compared
GROUP BY table_name, record_id
HAVING differing_deliveries > 0
