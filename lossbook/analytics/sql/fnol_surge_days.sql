-- uses: silver_fnol
WITH daily AS (
    SELECT event_type, event_time_clean::DATE AS event_date, count(*) AS notices
    FROM silver_fnol
    WHERE event_time_clean IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(e.notices), 0)::BIGINT AS prior_28d_notices
    FROM daily d LEFT JOIN daily e
        ON e.event_type = d.event_type AND d.event_date - e.event_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, 28 * notices / nullif(prior_28d_notices, 0) AS surge_factor,
    notices >= 5 AND coalesce(surge_factor > 3, true) AS is_surge
FROM compared
