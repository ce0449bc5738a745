-- Row count of every mart.
,
priced AS (
  SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS order_date, status,
         CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT) AS c
  FROM orders_live
),
daily AS (SELECT order_date, status, count(*) AS orders, sum(c) AS c FROM priced GROUP BY ALL),
sales AS (
  SELECT p.category, p.name AS product, sum(i.quantity) AS units,
         sum(CAST(round(CAST(CAST(i.quantity * i.unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM items_live i JOIN products_live p ON i.product_id = p.id
  GROUP BY ALL
),
per_customer AS (
  SELECT customer_id, count(*) AS orders, sum(CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM orders_live WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
  GROUP BY customer_id
),
ltv AS (
  SELECT p.customer_id, h.name, h.city, h.tier, p.orders, p.c
  FROM per_customer p JOIN cust_hist h ON h.is_current AND h.id = p.customer_id
)
SELECT 'customer_ltv' AS mart, (SELECT count(*) FROM ltv) AS "rows"
UNION ALL SELECT 'daily_revenue', (SELECT count(*) FROM daily)
UNION ALL SELECT 'top_products', (SELECT count(*) FROM sales)
