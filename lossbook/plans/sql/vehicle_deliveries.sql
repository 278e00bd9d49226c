-- Every vehicle row that has its id, cleaned. year_read is null where the default applies.
SELECT * REPLACE (coalesce(vehicle_type, 'OTHER') AS vehicle_type),
    coalesce(trim(brand, ' '), 'UNKNOWN') AS brand_clean,
    coalesce(trim(model, ' '), 'UNKNOWN') AS model_clean,
    try_cast(regexp_extract(year, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS year_read,
    coalesce(year_read, 0) AS year_clean,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY arrived_at, line_id) = 1 AS is_kept
FROM raw_vehicles
WHERE vehicle_id IS NOT NULL
