-- uses: landed_claims as raw_claims, landed_customers as raw_customers
-- uses: landed_policies as raw_policies, fact_claims_incremental as fact_claims
-- uses: kpi_premium_by_risk_category_mv
SELECT * FROM kpi_premium_by_risk_category_mv
