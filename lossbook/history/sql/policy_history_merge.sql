-- uses: policy_deliveries
WITH effective AS (
    SELECT *, last_updated_clean AS valid_from,
        (customer_id, premium_amount_clean, status) AS tracked
    FROM policy_deliveries
    WHERE last_updated_clean IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY policy_id, last_updated_clean ORDER BY arrived_at DESC, line_id DESC
    ) = 1
), openings AS (
    SELECT * FROM effective
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY policy_id ORDER BY valid_from)
)
SELECT policy_id, customer_id, premium_amount_clean, status, valid_from,
    lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
