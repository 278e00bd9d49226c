-- uses: landed_lines, file_routing_report
SELECT file_path, line_no, len(header)::INT AS expected_fields, len(fields)::INT AS found_fields,
    line
FROM landed_lines
WHERE len(fields) <> len(header)
    AND file_path IN (SELECT file_path FROM file_routing_report WHERE outcome = 'routed')
