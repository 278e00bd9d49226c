-- uses: complete_file_lines as routed_lines, stored_records
SELECT * FROM stored_records
