-- Lifetime value of every current customer with orders: order count, value,
-- average order and value decile (1 = highest). Cancelled orders are left
-- out, refunded ones count. Orders are summed per customer before the join,
-- so a customer owning a large share of the orders is one row there.
--
-- Deciles follow NTILE(10) over (value DESC, customer_id ASC): the first
-- N mod 10 tiles take one extra row. A plain NTILE would sort every
-- customer in one task, so the position of each customer is computed in
-- parallel instead: approximate percentiles of the sort key cut customers
-- into ranges, each range is ranked on its own, and the counts of earlier
-- ranges are added. Positions are exact whatever the cut points are.
WITH current_customers AS (
  SELECT id AS customer_id, name, city, tier
  FROM customers
  WHERE is_current
),
per_customer AS (
  SELECT
    customer_id,
    COUNT(*) AS orders,
    SUM(CAST(TRY_CAST(total_amount AS DECIMAL(20, 2)) * 100 AS BIGINT)) AS cents
  FROM orders
  WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
  GROUP BY customer_id
),
valued AS (
  SELECT
    c.customer_id, c.name, c.city, c.tier, p.orders, p.cents,
    -- One number that sorts by value descending, then customer_id ascending.
    CAST(-p.cents AS DECIMAL(38, 0)) * 10000000000 + c.customer_id AS sort_key
  FROM per_customer p
  JOIN current_customers c ON p.customer_id = c.customer_id
),
cuts AS (
  -- Cut points at every percentile of the sort key: 100 ranges ranked in parallel.
  SELECT percentile_approx(sort_key, array(
    0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11,
    0.12, 0.13, 0.14, 0.15, 0.16, 0.17, 0.18, 0.19, 0.20, 0.21, 0.22,
    0.23, 0.24, 0.25, 0.26, 0.27, 0.28, 0.29, 0.30, 0.31, 0.32, 0.33,
    0.34, 0.35, 0.36, 0.37, 0.38, 0.39, 0.40, 0.41, 0.42, 0.43, 0.44,
    0.45, 0.46, 0.47, 0.48, 0.49, 0.50, 0.51, 0.52, 0.53, 0.54, 0.55,
    0.56, 0.57, 0.58, 0.59, 0.60, 0.61, 0.62, 0.63, 0.64, 0.65, 0.66,
    0.67, 0.68, 0.69, 0.70, 0.71, 0.72, 0.73, 0.74, 0.75, 0.76, 0.77,
    0.78, 0.79, 0.80, 0.81, 0.82, 0.83, 0.84, 0.85, 0.86, 0.87, 0.88,
    0.89, 0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99
  ), 20000) AS points
  FROM valued
),
with_cuts AS (
  SELECT v.*, (SELECT points FROM cuts) AS points
  FROM valued v
),
ranged AS (
  SELECT *, size(filter(points, x -> x < sort_key)) AS range_id
  FROM with_cuts
),
range_sizes AS (
  SELECT range_id, COUNT(*) AS n FROM ranged GROUP BY range_id
),
range_offsets AS (
  -- One row per range: at most a hundred rows.
  SELECT
    range_id,
    COALESCE(SUM(n) OVER (ORDER BY range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    SUM(n) OVER () AS total
  FROM range_sizes
),
positioned AS (
  SELECT
    r.*,
    o.total,
    o.before + ROW_NUMBER() OVER (PARTITION BY r.range_id ORDER BY r.sort_key) AS pos
  FROM ranged r
  JOIN range_offsets o ON r.range_id = o.range_id
),
tiled AS (
  SELECT
    *,
    total DIV 10 AS q,
    total % 10 AS extra
  FROM positioned
)
SELECT
  customer_id,
  name,
  city,
  tier,
  orders,
  CAST(cents / 100 AS DECIMAL(18, 2)) AS lifetime_value,
  CAST(SIGN(cents) * ((2 * ABS(cents) + orders) DIV (2 * orders)) / 100 AS DECIMAL(18, 2)) AS avg_order_value,
  CAST(CASE WHEN pos <= extra * (q + 1) THEN (pos - 1) DIV (q + 1) + 1
            ELSE extra + (pos - extra * (q + 1) - 1) DIV q + 1 END AS INT) AS value_decile
FROM tiled
