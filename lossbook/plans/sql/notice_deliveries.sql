-- Every loss notice that has its id, cleaned.
SELECT * REPLACE (
        coalesce(event_type, 'UNKNOWN') AS event_type,
        coalesce(description, 'NO DESCRIPTION') AS description
    ),
    CASE WHEN regexp_full_match(event_time, '\d\d-\d\d-\d{4} \d\d:\d\d')
        THEN try_strptime(event_time, '%d-%m-%Y %H:%M') END AS event_time_clean,
    row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM raw_fnol
WHERE event_id IS NOT NULL
