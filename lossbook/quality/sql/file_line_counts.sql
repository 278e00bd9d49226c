-- uses: landed_lines
SELECT f.*, count(*) FILTER (NOT is_header) AS data_lines
FROM landing_files f LEFT JOIN landed_lines USING (file_path)
GROUP BY ALL
