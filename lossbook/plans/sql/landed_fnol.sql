-- The lines of the loss notice files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'event_id')], '') AS event_id,
    nullif(fields[list_position(header, 'event_time')], '') AS event_time,
    nullif(fields[list_position(header, 'event_type')], '') AS event_type,
    nullif(fields[list_position(header, 'description')], '') AS description,
    nullif(fields[list_position(header, 'people_involved')], '') AS people_involved,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'fnol'
