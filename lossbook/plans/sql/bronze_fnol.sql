-- uses: landed_fnol
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_fnol
