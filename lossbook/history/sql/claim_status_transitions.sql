-- uses: claim_deliveries
WITH stays AS (
    SELECT claim_id, upper(trim(claim_status, ' ')) AS status, arrived_at, line_id
    FROM claim_deliveries
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY claim_id ORDER BY arrived_at, line_id)
), moves AS (
    SELECT claim_id, status AS from_status, lead(status) OVER life AS to_status,
        lead(arrived_at::DATE) OVER life - arrived_at::DATE AS days
    FROM stays
    WINDOW life AS (PARTITION BY claim_id ORDER BY arrived_at, line_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims,
    avg(days) AS avg_days, max(days)::INT AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
