-- Products ranked by revenue within category, with category shares.
,
sales AS (
  SELECT p.category, p.name AS product, sum(i.quantity) AS units,
         sum(CAST(round(CAST(CAST(i.quantity * i.unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM items_live i JOIN products_live p ON i.product_id = p.id
  GROUP BY ALL
)
SELECT category, product, units, CAST(c AS DECIMAL(38, 0)) / 100 AS gross_revenue,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY c DESC) AS INTEGER) AS rank_in_category,
  CASE WHEN sum(c) OVER (PARTITION BY category) = 0 THEN NULL
       ELSE CAST((2 * 10000 * CAST(c AS HUGEINT) + sum(c) OVER (PARTITION BY category))
                 // (2 * sum(c) OVER (PARTITION BY category)) AS DECIMAL(38, 0)) / 100 END AS category_share_pct
FROM sales
