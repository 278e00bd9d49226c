-- uses: silver_claims
WITH starts AS (
    SELECT policy_id, claim_date_clean AS episode_start
    FROM (SELECT DISTINCT policy_id, claim_date_clean FROM silver_claims)
    WHERE claim_date_clean IS NOT NULL
    WINDOW days AS (PARTITION BY policy_id ORDER BY episode_start)
    QUALIFY coalesce(episode_start - lag(episode_start) OVER days > 30, true)
)
SELECT c.policy_id, episode_start, max(claim_date_clean) AS episode_end, count(*) AS claim_count,
    sum(claim_amount_clean)::DECIMAL(22, 2) AS total_claim_amount
FROM silver_claims c
ASOF JOIN starts s ON s.policy_id = c.policy_id AND claim_date_clean >= episode_start
GROUP BY ALL
HAVING count(*) > 1
