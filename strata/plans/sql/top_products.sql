-- Products ranked by gross revenue within their category, with each one's
-- share of the category's revenue. Products are grouped by category and
-- name (ids sharing a name merge). Items are summed per product id before
-- the join, so a best-selling product is one row when it meets the products
-- table. Money is in whole cents; the share is rounded half up.
WITH item_totals AS (
  SELECT
    product_id,
    SUM(quantity) AS units,
    SUM(CAST(TRY_CAST(quantity * unit_price AS DECIMAL(20, 2)) * 100 AS BIGINT)) AS cents
  FROM order_items
  GROUP BY product_id
),
sales AS (
  SELECT p.category, p.name AS product, SUM(i.units) AS units, SUM(i.cents) AS cents
  FROM item_totals i
  JOIN products p ON i.product_id = p.id
  GROUP BY p.category, p.name
),
shares AS (
  SELECT
    category, product, units, cents,
    DENSE_RANK() OVER (PARTITION BY category ORDER BY cents DESC) AS rank_in_category,
    SUM(cents) OVER (PARTITION BY category) AS category_cents
  FROM sales
)
SELECT
  category,
  product,
  units,
  CAST(cents / 100 AS DECIMAL(18, 2)) AS gross_revenue,
  CAST(rank_in_category AS INT) AS rank_in_category,
  CASE WHEN category_cents = 0 THEN NULL
       ELSE CAST(SIGN(cents) * SIGN(category_cents)
                 * ((2 * ABS(CAST(cents AS DECIMAL(38, 0))) * 10000 + ABS(category_cents))
                    DIV (2 * ABS(category_cents))) / 100 AS DECIMAL(18, 2))
  END AS category_share_pct
FROM shares
