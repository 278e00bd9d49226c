-- uses: dim_customer, fact_claims, high_risk_customers_kpi_mv
WITH personal AS (
    SELECT unnest(['dim_customer', 'gold_customer_history_scd2']) AS dataset, customer_id,
        name_clean AS name, city_clean AS city
    FROM dim_customer
    UNION ALL
    SELECT unnest(['fact_claims', 'gold_base_mv']), customer_id, customer_name, city FROM fact_claims
    UNION ALL
    SELECT 'high_risk_customers_kpi_mv', customer_id, customer_name, NULL
    FROM high_risk_customers_kpi_mv
), reads AS (
    SELECT 1 AS read_no, count(*) > 0 AS allowed
    FROM group_members WHERE user_name = 'user_001' AND group_name = 'account_users'
    UNION ALL SELECT 2, false
)
SELECT read_no, dataset, customer_id, count(*) AS row_count,
    if(allowed, name, name[:1] || repeat('*', length(name) - 1)) AS name_seen,
    if(allowed, city, city[:1] || repeat('*', length(city) - 1)) AS city_seen
FROM personal, reads
GROUP BY ALL
