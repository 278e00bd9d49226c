-- uses: dim_customer, dim_policy, dim_vehicle, fact_claims, gold_base_mv, gold_customer_masked
-- uses: gold_customer_history_scd2, kpi_claims_by_status_mv, kpi_customers_by_state_mv
-- uses: kpi_policy_status_summary_mv, kpi_premium_by_risk_category_mv, high_claim_outliers_mv
-- uses: repeat_claims_mv, policy_kpi_mv, settlement_rate_kpi_mv, high_risk_customers_kpi_mv
SELECT dataset, row_count, amount::DECIMAL(32, 2) AS amount_total
FROM (
    SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_policy', count(*), sum(premium_amount_clean) FROM dim_policy
    UNION ALL SELECT 'dim_vehicle', count(*), NULL FROM dim_vehicle
    UNION ALL SELECT 'fact_claims', count(*), sum(claim_amount) FROM fact_claims
    UNION ALL SELECT 'gold_base_mv', count(*), sum(claim_amount) FROM gold_base_mv
    UNION ALL SELECT 'gold_customer_history_scd2', count(*), NULL FROM gold_customer_history_scd2
    UNION ALL SELECT 'gold_customer_masked', count(*), NULL FROM gold_customer_masked
    UNION ALL SELECT 'kpi_claims_by_status_mv', count(*), sum(total_claim_amount)
        FROM kpi_claims_by_status_mv
    UNION ALL SELECT 'kpi_customers_by_state_mv', count(*), NULL FROM kpi_customers_by_state_mv
    UNION ALL SELECT 'kpi_policy_status_summary_mv', count(*), sum(total_premium)
        FROM kpi_policy_status_summary_mv
    UNION ALL SELECT 'kpi_premium_by_risk_category_mv', count(*), sum(total_premium)
        FROM kpi_premium_by_risk_category_mv
    UNION ALL SELECT 'high_claim_outliers_mv', count(*), sum(claim_amount)
        FROM high_claim_outliers_mv
    UNION ALL SELECT 'repeat_claims_mv', count(*), NULL FROM repeat_claims_mv
    UNION ALL SELECT 'policy_kpi_mv', count(*), sum(total_claim_amount) FROM policy_kpi_mv
    UNION ALL SELECT 'settlement_rate_kpi_mv', count(*), NULL FROM settlement_rate_kpi_mv
    UNION ALL SELECT 'high_risk_customers_kpi_mv', count(*), sum(total_claim_amount)
        FROM high_risk_customers_kpi_mv
) totals (dataset, row_count, amount)
