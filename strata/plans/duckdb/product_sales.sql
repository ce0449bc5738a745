-- Units and gross revenue per category and product name.
,
sales AS (
  SELECT p.category, p.name AS product, sum(i.quantity) AS units,
         sum(CAST(round(CAST(CAST(i.quantity * i.unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM items_live i JOIN products_live p ON i.product_id = p.id
  GROUP BY ALL
)
SELECT category, product, units, CAST(c AS DECIMAL(38, 0)) / 100 AS gross_revenue FROM sales
