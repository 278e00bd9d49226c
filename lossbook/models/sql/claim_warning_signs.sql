-- The columns of the triage table that no model decides.
-- uses: landed_claims as raw_claims, landed_customers as raw_customers
-- uses: landed_policies as raw_policies, high_claim_outliers_mv, claim_velocity
-- uses: double_filed_claims, claims_outside_cover, claims_customer_as_of
SELECT claim_id, o.claim_amount, outlier_category, prior_claims_30d, original_claim_id,
    claim_id IN (SELECT claim_id FROM claims_outside_cover) AS outside_cover, risk_at_loss,
    claim_id[-1] IN ('0', '5') AS held_out
FROM high_claim_outliers_mv o
LEFT JOIN claim_velocity USING (claim_id)
LEFT JOIN double_filed_claims USING (claim_id)
LEFT JOIN claims_customer_as_of USING (claim_id)
