-- uses: customer_deliveries
WITH effective AS (
    SELECT *, (name_clean, city_clean, state_clean, risk_category) AS tracked
    FROM customer_deliveries
    QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY line_id DESC) = 1
), openings AS (
    SELECT *, arrived_at::TIMESTAMP AS valid_from FROM effective
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY arrived_at)
)
SELECT customer_id, name_clean, city_clean, state_clean, risk_category, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
