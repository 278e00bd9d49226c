-- uses: claim_deliveries
WITH cells AS (
    SELECT date_trunc('month', claim_date_clean)::DATE AS loss_month,
        date_diff('month', claim_date_clean, arrived_at::DATE)::INT AS lag_months,
        count(*) AS reported_claims, sum(claim_amount_clean)::DECIMAL(22, 2) AS reported_amount
    FROM claim_deliveries
    WHERE is_kept AND claim_date_clean <= arrived_at::DATE
    GROUP BY ALL
)
SELECT *, (sum(reported_claims) OVER so_far)::BIGINT AS cumulative_claims,
    (sum(reported_amount) OVER so_far)::DECIMAL(32, 2) AS cumulative_amount
FROM cells
WINDOW so_far AS (PARTITION BY loss_month ORDER BY lag_months)
