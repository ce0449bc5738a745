-- Orders, revenue and average order value per order date and status.
,
priced AS (
  SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS order_date, status,
         CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT) AS c
  FROM orders_live
),
daily AS (SELECT order_date, status, count(*) AS orders, sum(c) AS c FROM priced GROUP BY ALL)
SELECT order_date, status, orders, CAST(c AS DECIMAL(38, 0)) / 100 AS revenue,
       CAST((2 * c + orders) // (2 * orders) AS DECIMAL(38, 0)) / 100 AS avg_order_value
FROM daily
