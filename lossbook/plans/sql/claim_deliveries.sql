-- Every claim row that has its ids, cleaned. claim_amount_read is null where the default applies.
WITH read AS (
    SELECT *,
        try_cast(regexp_extract(
            claim_amount, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DECIMAL(38, 2)) AS number,
        regexp_extract(
            claim_date,
            '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*$',
            ['y', 'm', 'd']
        ) AS parts
    FROM raw_claims
    WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL
)
SELECT * EXCLUDE (number, parts) REPLACE (coalesce(claim_status, 'UNKNOWN') AS claim_status),
    try_cast(number AS DECIMAL(12, 2)) AS claim_amount_read,
    coalesce(claim_amount_read, 0)::DECIMAL(12, 2) AS claim_amount_clean,
    try_strptime(concat_ws(
        '-', parts.y, coalesce(nullif(parts.m, ''), '1'), coalesce(nullif(parts.d, ''), '1')
    ), '%Y-%m-%d')::DATE AS claim_date_clean,
    row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM read
