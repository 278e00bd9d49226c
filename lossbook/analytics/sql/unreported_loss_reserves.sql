-- uses: claim_reporting_triangle
WITH cells AS (
    SELECT *, min(loss_month + to_months(lag_months)) OVER () AS first_load,
        date_diff('month', loss_month, max(loss_month + to_months(lag_months)) OVER ()) AS age
    FROM claim_reporting_triangle
), steps AS (
    SELECT step, sum(reported_amount) FILTER (lag_months < step) AS earlier,
        sum(reported_amount) FILTER (lag_months <= step) AS later
    FROM (SELECT *, unnest(generate_series(1, age)) AS step FROM cells)
    WHERE loss_month >= first_load
    GROUP BY step
), months AS (
    SELECT loss_month, age::INT AS age_months, sum(reported_amount)::DECIMAL(32, 2) AS amount
    FROM cells
    GROUP BY loss_month, age, first_load
    QUALIFY date_diff('month', loss_month, first_load)
        <= count_if(loss_month < first_load) OVER (ORDER BY loss_month DESC)
)
SELECT loss_month, age_months, amount AS reported_amount,
    coalesce(product(later / earlier ORDER BY step), 1) AS development_factor,
    amount * (development_factor - 1) AS unreported_amount
FROM months LEFT JOIN steps ON step > age_months AND earlier > 0
GROUP BY loss_month, age_months, amount
