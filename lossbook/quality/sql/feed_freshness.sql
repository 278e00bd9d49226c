-- uses: file_line_counts, file_routing_report
WITH deliveries AS (
    SELECT feed, arrived_at::DATE AS day, count(*) AS files, sum(data_lines)::BIGINT AS lines
    FROM file_line_counts JOIN file_routing_report USING (file_path)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM deliveries
), days AS (
    SELECT *, (
        SELECT list_sort(list(e.lines ORDER BY e.day DESC)[:28])
        FROM deliveries e WHERE e.feed = grid.feed AND e.day < grid.day
    ) AS recent, (
        SELECT max(e.day) FROM deliveries e WHERE e.feed = grid.feed AND e.day <= grid.day
    ) AS last_delivery
    FROM (
        SELECT unnest(['claims', 'customers', 'fnol', 'payments', 'policies', 'vehicles']) AS feed,
            day
        FROM calendar
    ) grid LEFT JOIN deliveries USING (feed, day)
)
SELECT feed, day AS arrival_date, coalesce(files, 0) AS file_count,
    coalesce(lines, 0) AS row_count, (day - last_delivery)::INT AS days_since_delivery,
    recent[(len(recent) + 1) // 2] AS usual_rows,
    CASE WHEN files IS NULL THEN 'missing' WHEN row_count < usual_rows / 3 THEN 'small'
        WHEN row_count > 3 * usual_rows THEN 'large' ELSE 'normal' END AS status
FROM days
