-- Every policy row that has its ids, cleaned. premium_read is null where the default applies.
WITH read AS (
    SELECT *,
        try_cast(regexp_extract(
            premium_amount, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DECIMAL(38, 2)) AS number,
        regexp_extract(
            last_updated,
            '^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)'
                || '(?:[ T](\d\d?:\d\d?)(?::(\d\d?)(?:\.(\d+))?)?'
                || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?)?)?[[:space:]]*$',
            ['y', 'm', 'd', 'clock', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS parts
    FROM raw_policies
    WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT * EXCLUDE (number, parts) REPLACE (coalesce(status, 'UNKNOWN') AS status),
    try_cast(number AS DECIMAL(10, 2)) AS premium_read,
    coalesce(premium_read, 0)::DECIMAL(10, 2) AS premium_amount_clean,
    try_strptime(concat_ws(
        ' ', parts.y, coalesce(nullif(parts.m, ''), '1'), coalesce(nullif(parts.d, ''), '1'),
        coalesce(nullif(parts.clock, ''), '0:0'), coalesce(nullif(parts.s, ''), '0'),
        rpad(parts.fraction, 6, '0')
    ), '%Y %m %d %H:%M %S %f') - to_minutes(
        (parts.sign || '1')::INT * (('0' || parts.zone_h)::INT * 60 + ('0' || parts.zone_m)::INT)
    ) AS last_updated_clean,
    row_number() OVER (PARTITION BY policy_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM read
