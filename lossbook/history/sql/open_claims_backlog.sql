-- uses: claim_deliveries
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(arrived_at::DATE)), max(arrived_at::DATE), INTERVAL 1 MONTH
    ))) AS month_end
    FROM claim_deliveries
), states AS (
    SELECT month_end, claim_id, month_end - min(arrived_at::DATE) AS age,
        last(claim_amount_clean ORDER BY arrived_at, line_id) AS amount,
        upper(trim(last(claim_status ORDER BY arrived_at, line_id), ' ')) IN ('OPEN', 'IN_REVIEW')
            AS is_open
    FROM months JOIN claim_deliveries ON arrived_at::DATE <= month_end
    GROUP BY month_end, claim_id
)
SELECT month_end, count(*) FILTER (is_open) AS open_claims,
    coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(22, 2) AS open_amount,
    count(*) FILTER (is_open AND NOT was_open) AS entered,
    count(*) FILTER (was_open AND NOT is_open) AS exited,
    count(*) FILTER (is_open AND age > 30) AS over_30_days,
    count(*) FILTER (is_open AND age > 90) AS over_90_days,
    count(*) FILTER (is_open AND age > 365) AS over_365_days
FROM (
    SELECT *, lag(is_open, 1, false) OVER (PARTITION BY claim_id ORDER BY month_end) AS was_open
    FROM states
)
GROUP BY month_end
