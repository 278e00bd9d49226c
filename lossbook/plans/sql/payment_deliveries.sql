-- Every payment row, keyless ones too, cleaned. amount_read is null where the default applies.
SELECT *,
    try_cast(try_cast(regexp_extract(
        amount, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS amount_read,
    coalesce(amount_read, 0)::DECIMAL(10, 2) AS amount_clean,
    payment_id IS NOT NULL
        AND row_number() OVER (PARTITION BY payment_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM raw_payments
