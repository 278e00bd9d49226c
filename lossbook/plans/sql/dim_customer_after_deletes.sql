-- uses: customer_deliveries
SELECT customer_id, name_clean, city_clean, state_clean, risk_category,
    arrived_at >= TIMESTAMP '2024-01-01' AS still_in_silver
FROM customer_deliveries
WHERE is_kept
