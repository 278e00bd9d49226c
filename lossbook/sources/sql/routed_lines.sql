-- Data lines, once for each feed that takes their file, numbered in arrival order.
-- uses: landed_lines, file_routing_report
SELECT feed, file_path, arrived_at, header, fields,
    row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS line_id
FROM landed_lines JOIN file_routing_report USING (file_path)
WHERE outcome = 'routed' AND NOT is_header
