-- uses: notice_deliveries
WITH notices AS (
    SELECT event_time_clean::DATE AS event_date, arrived_at,
        arrived_at >= event_date + INTERVAL 96 HOURS AS is_late
    FROM notice_deliveries
    WHERE is_kept AND event_time_clean IS NOT NULL
)
SELECT event_date, count(*) FILTER (NOT is_late) AS on_time_notices,
    count(*) FILTER (is_late) AS late_notices,
    (max(arrived_at::DATE - event_date) FILTER (is_late))::INT AS max_delay_days
FROM notices
GROUP BY ALL
