-- uses: fact_claims, customer_change_history
SELECT claim_id, f.customer_id, claim_date, claim_amount, valid_from AS version_from,
    state_clean AS state_at_loss, h.risk_category AS risk_at_loss,
    h.risk_category <> f.risk_category AS risk_differs
FROM fact_claims f LEFT JOIN customer_change_history h
    ON h.customer_id = f.customer_id AND valid_from <= claim_date
    AND coalesce(valid_to, 'infinity') > claim_date
