-- The lines of the vehicle files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'vehicle_id')], '') AS vehicle_id,
    nullif(fields[list_position(header, 'vehicle_type')], '') AS vehicle_type,
    nullif(fields[list_position(header, 'brand')], '') AS brand,
    nullif(fields[list_position(header, 'model')], '') AS model,
    nullif(fields[list_position(header, 'year')], '') AS year,
    nullif(fields[list_position(header, 'engine_litres')], '') AS engine_litres,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'vehicles'
