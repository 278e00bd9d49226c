-- uses: landed_vehicles
SELECT * EXCLUDE (arrived_at, line_id) FROM landed_vehicles
