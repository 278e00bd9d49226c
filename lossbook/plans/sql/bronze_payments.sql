-- uses: landed_payments
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_payments
