-- uses: claims_latest_upsert
SELECT claim_status, count(*) AS total_claims,
    sum(claim_amount_clean)::DECIMAL(22, 2) AS total_claim_amount
FROM claims_latest_upsert
GROUP BY ALL
