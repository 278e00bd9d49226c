-- uses: payment_deliveries
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
    count(*) AS delivered_rows, sum(amount_clean)::DECIMAL(20, 2) AS delivered_amount,
    count(*) FILTER (is_kept) AS kept_rows,
    sum(if(is_kept, amount_clean, 0))::DECIMAL(20, 2) AS kept_amount,
    sum(if(NOT is_kept AND payment_id IS NOT NULL, amount_clean, 0))::DECIMAL(20, 2)
        AS repeated_amount,
    sum(if(payment_id IS NULL, amount_clean, 0))::DECIMAL(20, 2) AS keyless_amount
FROM payment_deliveries
GROUP BY ALL
