-- uses: customer_deliveries, customer_change_history, fact_claims_incremental
WITH erased AS (
    SELECT customer_id, if(min(requested_at) < TIMESTAMP '2024-07-01', 1, 2) AS erased_after_run
    FROM erasure_requests
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT customer_id, 'rows' AS kind, 3 AS n, arrived_at >= TIMESTAMP '2024-07-01' AS in_run_2
    FROM customer_deliveries WHERE is_kept
    UNION ALL
    SELECT customer_id, 'rows', 1, valid_from >= TIMESTAMP '2024-07-01' FROM customer_change_history
    UNION ALL
    SELECT customer_id, 'delivery', 1, arrived_at >= TIMESTAMP '2024-07-01' FROM customer_deliveries
    UNION ALL
    SELECT customer_id, if(risk_category IS NULL, 'fact', 'named fact'), 1, run_no = 2
    FROM fact_claims_incremental WHERE customer_id IS NOT NULL
), fates AS (
    SELECT *, CASE WHEN erased_after_run IS NULL THEN 'left'
        WHEN erased_after_run = 1 AND in_run_2 THEN 'blocked' ELSE 'erased' END AS fate
    FROM items FULL JOIN erased USING (customer_id)
)
SELECT customer_id, erased_after_run,
    coalesce(sum(n) FILTER (kind = 'rows' AND fate = 'erased'), 0)::BIGINT AS rows_deleted,
    count(*) FILTER (kind = 'named fact' AND fate = 'erased') AS facts_blanked,
    count(*) FILTER (kind = 'delivery' AND fate = 'blocked') AS deliveries_blocked,
    coalesce(sum(n) FILTER (kind = 'rows' AND fate = 'left'), 0)::BIGINT AS rows_left,
    count(*) FILTER (kind LIKE '%fact') AS fact_rows,
    count(*) FILTER (kind = 'named fact' AND fate = 'left') AS named_fact_rows
FROM fates
GROUP BY customer_id, erased_after_run
