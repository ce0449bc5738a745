-- Orders, revenue and average order value per order date and current status.
-- order_date is the date written in the first 10 characters of created_at
-- (any zone ignored); cancelled orders are included. Money is summed in
-- whole cents and the average is rounded half up to cents.
WITH priced AS (
  SELECT
    TRY_CAST(SUBSTR(created_at, 1, 10) AS DATE) AS order_date,
    status,
    CAST(TRY_CAST(total_amount AS DECIMAL(20, 2)) * 100 AS BIGINT) AS cents
  FROM orders
),
daily AS (
  SELECT order_date, status, COUNT(*) AS orders, SUM(cents) AS cents
  FROM priced
  GROUP BY order_date, status
)
SELECT
  order_date,
  status,
  orders,
  CAST(cents / 100 AS DECIMAL(18, 2)) AS revenue,
  CAST(SIGN(cents) * ((2 * ABS(cents) + orders) DIV (2 * orders)) / 100 AS DECIMAL(18, 2)) AS avg_order_value
FROM daily
