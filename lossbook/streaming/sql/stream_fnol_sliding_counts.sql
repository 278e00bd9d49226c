-- uses: silver_fnol
WITH windows AS (
    SELECT event_type,
        time_bucket(INTERVAL 6 HOURS, event_time_clean) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM silver_fnol
    WHERE event_time_clean IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, event_type,
    count(*) AS notices
FROM windows
GROUP BY ALL
