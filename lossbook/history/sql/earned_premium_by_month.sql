-- uses: policy_history_merge, silver_customers, silver_claims
WITH days AS (
    SELECT *, unnest(generate_series(
        valid_from::DATE,
        least(valid_to::DATE, (SELECT max(arrived_at::DATE) FROM raw_policies)),
        INTERVAL 1 DAY
    )) AS midnight
    FROM policy_history_merge
    WHERE upper(trim(status, ' ')) = 'ACTIVE'
), losses AS (
    SELECT policy_id, claim_date_clean::TIMESTAMP AS midnight, count(*) AS claims,
        sum(claim_amount_clean) AS amount
    FROM silver_claims
    GROUP BY ALL
), months AS (
    SELECT date_trunc('month', midnight)::DATE AS earning_month, risk_category,
        count(DISTINCT policy_id) AS policies, count(*) AS policy_days,
        (sum(premium_amount_clean) * 100)::HUGEINT AS cents,
        coalesce(sum(claims), 0)::BIGINT AS total_claims,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_claim_amount
    FROM days LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN losses USING (policy_id, midnight)
    WHERE valid_from <= midnight AND (is_current OR midnight < valid_to)
    GROUP BY ALL
)
SELECT earning_month, risk_category, policies, policy_days,
    ((2 * cents + sign(cents) * 365) // 730)::DECIMAL(19, 0) * 0.01 AS earned_premium,
    total_claims, total_claim_amount,
    if(earned_premium > 0, total_claim_amount / earned_premium, 0) AS loss_ratio
FROM months
