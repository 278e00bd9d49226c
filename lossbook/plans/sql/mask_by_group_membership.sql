-- uses: dim_customer, gold_customer_masked
WITH views AS (
    SELECT unnest(['user_001', 'user_002']) AS reader, m.*, d.name_clean, d.city_clean
    FROM gold_customer_masked m JOIN dim_customer d USING (customer_id)
), members AS (
    SELECT user_name FROM group_members WHERE group_name = 'account_users'
)
SELECT reader, customer_id,
    CASE WHEN reader IN (FROM members) THEN name_clean ELSE customer_name END AS customer_name,
    CASE WHEN reader IN (FROM members) THEN city_clean ELSE city END AS city,
    state, risk_category
FROM views
