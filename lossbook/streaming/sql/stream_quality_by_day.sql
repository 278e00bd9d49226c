-- uses: claim_deliveries
WITH lines AS (
    SELECT arrived_at, is_kept, claim_amount_read, claim_date_clean FROM claim_deliveries
    UNION ALL BY NAME
    SELECT arrived_at FROM raw_claims WHERE claim_id IS NULL OR policy_id IS NULL
)
SELECT arrived_at::DATE AS arrival_date, count(*) AS rows_read,
    count(*) FILTER (is_kept IS NULL) AS rows_keyless,
    count(*) FILTER (is_kept) AS rows_kept,
    count(*) FILTER (NOT is_kept) AS rows_repeated,
    count(*) FILTER (is_kept AND claim_amount_read IS NULL) AS amounts_defaulted,
    count(*) FILTER (is_kept AND claim_amount_read < 0) AS amounts_negative,
    count(*) FILTER (is_kept AND claim_date_clean IS NULL) AS dates_missing
FROM lines
GROUP BY ALL
