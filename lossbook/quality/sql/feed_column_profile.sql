-- The outer joins add one row without a line_id to each table, so that an empty one shows too.
WITH cells AS (
    SELECT 'raw_claims' AS table_name, *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_claims r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_customers r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
    UNION ALL
    SELECT 'raw_fnol', *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_fnol r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
    UNION ALL
    SELECT 'raw_payments', *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_payments r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
    UNION ALL
    SELECT 'raw_policies', *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_policies r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
    UNION ALL
    SELECT 'raw_vehicles', *
    FROM (SELECT COLUMNS(r.*)::TEXT FROM raw_vehicles r FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (arrived_at, line_id))))
)
SELECT table_name, column_name, count(line_id) AS row_count,
    count(line_id) - count(v) AS null_count,
    count(*) FILTER (trim(v, ' ') = '') AS blank_count,
    count(*) FILTER (trim(v, ' ') <> '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
    count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
FROM cells
GROUP BY ALL
