-- The lines of the customer files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
    nullif(fields[list_position(header, 'name')], '') AS name,
    nullif(fields[list_position(header, 'city')], '') AS city,
    nullif(fields[list_position(header, 'state')], '') AS state,
    nullif(fields[list_position(header, 'risk_category')], '') AS risk_category,
    nullif(fields[list_position(header, 'paperless')], '') AS paperless,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'customers'
