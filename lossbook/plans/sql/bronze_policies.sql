-- uses: landed_policies
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_policies
