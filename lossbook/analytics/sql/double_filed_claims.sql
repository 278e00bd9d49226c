-- uses: claim_deliveries
SELECT claim_id, first(claim_id) OVER filings AS original_claim_id, policy_id,
    claim_date_clean AS claim_date, claim_amount_clean AS claim_amount,
    count(*) OVER loss AS group_size,
    (arrived_at::DATE - first(arrived_at::DATE) OVER filings)::INT AS days_later
FROM claim_deliveries
WHERE is_kept AND claim_date_clean IS NOT NULL AND claim_amount_clean > 0
WINDOW loss AS (PARTITION BY policy_id, claim_date_clean, claim_amount_clean),
    filings AS (loss ORDER BY arrived_at, line_id)
QUALIFY row_number() OVER filings > 1
