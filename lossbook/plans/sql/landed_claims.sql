-- The lines of the claim files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'claim_id')], '') AS claim_id,
    nullif(fields[list_position(header, 'policy_id')], '') AS policy_id,
    nullif(fields[list_position(header, 'claim_amount')], '') AS claim_amount,
    nullif(fields[list_position(header, 'claim_status')], '') AS claim_status,
    nullif(fields[list_position(header, 'claim_date')], '') AS claim_date,
    nullif(fields[list_position(header, 'adjuster')], '') AS adjuster,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'claims'
