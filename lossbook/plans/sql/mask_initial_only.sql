-- uses: fact_claims
SELECT claim_id, customer_id, customer_name[1] || '***' AS customer_name, city[1] || '***' AS city,
    customer_state, claim_amount
FROM fact_claims
