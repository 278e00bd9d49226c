-- Every customer row that has its id, cleaned.
SELECT customer_id,
    coalesce(trim(name, ' '), 'UNKNOWN') AS name_clean,
    coalesce(trim(city, ' '), 'UNKNOWN') AS city_clean,
    coalesce(upper(replace(trim(state, ' '), 'ß', 'ss')), 'UNKNOWN') AS state_clean,
    coalesce(risk_category, 'MEDIUM') AS risk_category,
    arrived_at, line_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM raw_customers
WHERE customer_id IS NOT NULL
