-- The lines of the payment files, bound by header name, with their arrival order.
-- uses: routed_lines
SELECT
    nullif(fields[list_position(header, 'payment_id')], '') AS payment_id,
    nullif(fields[list_position(header, 'amount')], '') AS amount,
    nullif(fields[list_position(header, 'paid_at')], '') AS paid_at,
    file_path AS source_file, arrived_at, line_id
FROM routed_lines
WHERE feed = 'payments'
