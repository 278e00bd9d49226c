-- The lines of the policy files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'policy_id')], '') AS policy_id,
    nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
    nullif(fields[list_position(header, 'premium_amount')], '') AS premium_amount,
    nullif(fields[list_position(header, 'status')], '') AS status,
    nullif(fields[list_position(header, 'last_updated')], '') AS last_updated,
    nullif(fields[list_position(header, 'renewal_date')], '') AS renewal_date,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'policies'
