-- uses: fact_claims
WITH months AS (
    SELECT customer_state, date_trunc('month', claim_date)::DATE AS month_start,
        count(*) AS total_claims, sum(claim_amount)::DECIMAL(22, 2) AS total_claim_amount
    FROM fact_claims
    WHERE claim_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT m.*,
        sum(if(date_diff('month', e.month_start, m.month_start) = 1, e.total_claim_amount, 0))
            AS previous,
        sum(e.total_claim_amount) AS twelve_months
    FROM months m JOIN months e ON e.customer_state IS NOT DISTINCT FROM m.customer_state
        AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT * EXCLUDE (previous, twelve_months), previous::DECIMAL(22, 2) AS previous_month_amount,
    CASE WHEN previous > 0 THEN 100 * (total_claim_amount - previous) / previous END AS change_pct,
    twelve_months::DECIMAL(32, 2) AS trailing_12m_amount
FROM compared
