WITH patterns (feed, pattern) AS (
    VALUES ('claims', 'claims'), ('customers', 'customers|customrs'), ('fnol', 'fnol'),
        ('payments', 'payments|paymnts'), ('policies', 'policies'),
        ('vehicles', 'vehicles|vehiclees')
)
SELECT file_path, coalesce(p.feed, 'none') AS feed,
    CASE WHEN p.feed IS NOT NULL THEN 'routed'
        WHEN ends_with(file_path, '.csv') THEN 'no_match'
        ELSE 'not_csv' END AS outcome,
    strlen(content) AS size_bytes
FROM landing_files LEFT JOIN patterns p
    ON ends_with(file_path, '.csv') AND regexp_matches(string_split(file_path, '/')[-1], p.pattern)
