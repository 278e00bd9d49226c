-- uses: silver_claims, silver_policies, silver_customers
SELECT c.claim_id, c.policy_id, p.customer_id,
    c.claim_amount_clean AS claim_amount, c.claim_status, c.claim_date_clean AS claim_date,
    p.premium_amount_clean AS premium_amount, p.status AS policy_status,
    o.risk_category, o.name_clean AS customer_name, o.city_clean AS city,
    o.state_clean AS customer_state,
    year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month,
    quarter(claim_date)::INT AS claim_quarter, dayofweek(claim_date)::INT + 1 AS claim_dayofweek
FROM silver_claims c
LEFT JOIN silver_policies p ON p.policy_id = c.policy_id
LEFT JOIN silver_customers o ON o.customer_id = p.customer_id
