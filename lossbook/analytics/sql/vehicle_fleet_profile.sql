-- uses: dim_vehicle
WITH vehicles AS (
    SELECT *, CASE WHEN year_clean BETWEEN 1900 AND 2030 THEN year_clean END AS valid_year,
        count(*) OVER (PARTITION BY vehicle_type, brand_clean, model_clean) AS of_model
    FROM dim_vehicle
)
SELECT vehicle_type, brand_clean, count(*) AS vehicles, count(DISTINCT model_clean) AS models,
    first(model_clean ORDER BY of_model DESC, model_clean) AS top_model,
    count(*) - count(valid_year) AS invalid_years, min(valid_year) AS oldest_year,
    max(valid_year) AS newest_year, avg(valid_year) AS avg_year
FROM vehicles
GROUP BY ALL
