-- Without the processing time.
-- uses: customer_deliveries
SELECT customer_id, name_clean, city_clean, state_clean, risk_category
FROM customer_deliveries
WHERE is_kept
