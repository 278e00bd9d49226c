-- uses: customer_change_history
WITH customers AS (
    SELECT
        arg_max(risk_category, valid_from) FILTER (valid_from <= '2024-01-01') AS risk_before,
        arg_max(state_clean, valid_from) FILTER (valid_from <= '2024-01-01') AS state_before,
        arg_max(risk_category, valid_from) AS risk_after,
        arg_max(state_clean, valid_from) AS state_after
    FROM customer_change_history
    WHERE valid_from <= '2025-01-01'
    GROUP BY customer_id
)
SELECT risk_before, risk_after, count(*) AS customers,
    count(*) FILTER (state_before <> state_after) AS moved_state,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_before) AS share
FROM customers
GROUP BY risk_before, risk_after
