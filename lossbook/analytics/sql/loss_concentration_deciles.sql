-- uses: policy_records
WITH claimants AS (
    SELECT sum(claims) AS claims, sum(claimed) AS amount,
        10 * (row_number() OVER (ORDER BY sum(claimed) DESC, customer_id) - 1)
            // count(*) OVER () + 1 AS decile
    FROM policy_records
    WHERE claims > 0
    GROUP BY customer_id
)
SELECT decile::INT AS decile, count(*) AS customers, sum(claims)::BIGINT AS total_claims,
    sum(amount)::DECIMAL(22, 2) AS total_claim_amount,
    min(amount)::DECIMAL(22, 2) AS min_customer_amount,
    CASE WHEN sum(sum(amount)) OVER () > 0
        THEN sum(sum(amount)) OVER (ORDER BY decile) / sum(sum(amount)) OVER ()
    END AS cumulative_share
FROM claimants
GROUP BY decile
