-- Without the processing time.
-- uses: vehicle_deliveries
SELECT vehicle_id, vehicle_type, brand_clean, model_clean, year_clean
FROM vehicle_deliveries
WHERE is_kept
