-- Tier moves between touching consecutive customer versions, per month.

SELECT CAST(date_trunc('month', effective_from) AS DATE) AS month, p_tier AS from_tier, tier AS to_tier, count(*) AS moves
FROM (
  SELECT *, lag(tier) OVER w AS p_tier, lag(effective_to) OVER w AS p_to, row_number() OVER w AS rn
  FROM cust_hist
  WINDOW w AS (PARTITION BY id ORDER BY effective_from, effective_to ASC NULLS LAST)
)
WHERE rn > 1 AND p_to = effective_from AND p_tier IS DISTINCT FROM tier
GROUP BY ALL
