-- uses: landed_claims
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_claims
