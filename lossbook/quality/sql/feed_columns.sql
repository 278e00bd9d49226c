-- Every name in a feed's headers, with the files that have it.
-- uses: landed_lines, file_routing_report
SELECT feed, column_name, count(DISTINCT file_path) AS file_count,
    min(arrived_at)::TIMESTAMP AS first_arrived_at
FROM (SELECT file_path, arrived_at, unnest(header) AS column_name FROM landed_lines WHERE is_header)
JOIN file_routing_report USING (file_path)
WHERE outcome = 'routed'
GROUP BY ALL
