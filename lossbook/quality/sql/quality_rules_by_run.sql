-- uses: run_silver_layer, quality_rule_report, quality_failed_rows
WITH failures AS (
    SELECT dataset, rule, record_id,
        CASE WHEN arrived_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS run_no
    FROM quality_failed_rows
)
SELECT dataset, run_no, rule, rows_added - count(record_id) AS passed, count(record_id) AS failed
FROM run_silver_layer JOIN quality_rule_report USING (dataset)
LEFT JOIN failures USING (dataset, rule, run_no)
WHERE run_no <= 2
GROUP BY dataset, run_no, rule, rows_added
