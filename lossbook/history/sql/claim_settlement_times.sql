-- uses: claim_deliveries
WITH claims AS (
    SELECT min(arrived_at)::DATE AS reported_on,
        bool_or(is_kept AND claim_status = 'SETTLED') AS at_once,
        (min(arrived_at) FILTER (claim_status = 'SETTLED'))::DATE - reported_on AS days
    FROM claim_deliveries
    GROUP BY claim_id
), months AS (
    SELECT date_trunc('month', reported_on)::DATE AS report_month, count(*) AS total_claims,
        count(*) FILTER (at_once) AS settled_on_arrival,
        count(days) FILTER (NOT at_once) AS settled_later,
        list(days::INT ORDER BY days) FILTER (NOT at_once AND days IS NOT NULL) AS waits
    FROM claims
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(settled_later * 50 + 99) // 100] AS median_days,
    waits[(settled_later * 90 + 99) // 100] AS p90_days
FROM months
