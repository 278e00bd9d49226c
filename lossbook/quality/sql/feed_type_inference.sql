-- uses: feed_values
WITH forms AS (
    SELECT *, regexp_full_match(value, '[+-]?\d+') AS is_whole,
        regexp_matches(value, '^\d{4}-\d\d-\d\d') AND try_cast(value[:10] AS DATE) IS NOT NULL
            AS has_date
    FROM feed_values
)
SELECT feed, column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS INT)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count_if(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN count_if(has_date AND length(value) = 10) THEN 'date'
        WHEN count_if(has_date AND regexp_full_match(
            value[11:], '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        )) THEN 'timestamp'
        WHEN count_if(lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM forms
GROUP BY feed, column_name
