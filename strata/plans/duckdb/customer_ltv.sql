-- Lifetime value, orders, average order and value decile per current customer.
,
per_customer AS (
  SELECT customer_id, count(*) AS orders, sum(CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM orders_live WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
  GROUP BY customer_id
),
ltv AS (
  SELECT p.customer_id, h.name, h.city, h.tier, p.orders, p.c
  FROM per_customer p JOIN cust_hist h ON h.is_current AND h.id = p.customer_id
)
SELECT customer_id, name, city, tier, orders, CAST(c AS DECIMAL(38, 0)) / 100 AS lifetime_value,
  CAST((2 * c + orders) // (2 * orders) AS DECIMAL(38, 0)) / 100 AS avg_order_value,
  CAST(ntile(10) OVER (ORDER BY c DESC, customer_id ASC) AS INTEGER) AS value_decile
FROM ltv
