-- uses: silver_claims, policy_history_merge
SELECT claim_id, c.policy_id, claim_date_clean AS claim_date, claim_amount_clean AS claim_amount,
    h.status AS status_at_loss, h.valid_from AS status_since
FROM silver_claims c LEFT JOIN policy_history_merge h
    ON h.policy_id = c.policy_id AND h.valid_from < claim_date_clean + 1
    AND coalesce(h.valid_to, 'infinity') >= claim_date_clean + 1
WHERE claim_date_clean IS NOT NULL
    AND c.policy_id IN (SELECT policy_id FROM policy_history_merge)
    AND NOT EXISTS (
        FROM policy_history_merge a
        WHERE a.policy_id = c.policy_id AND upper(trim(a.status, ' ')) = 'ACTIVE'
            AND a.valid_from < claim_date_clean + 1
            AND coalesce(a.valid_to, 'infinity') > claim_date_clean
    )
