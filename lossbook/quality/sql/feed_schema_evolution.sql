-- uses: feed_values
SELECT feed, column_name, file_count, first_arrived_at,
    first_arrived_at > min(first_arrived_at) OVER (PARTITION BY feed) AS is_added,
    count(value) AS filled_rows, count(line_id) - count(value) AS null_rows
FROM feed_values
GROUP BY feed, column_name, file_count, first_arrived_at
