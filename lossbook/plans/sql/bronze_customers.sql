-- uses: landed_customers
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_customers
