-- Quality gate on the rebuild's statistics at a 5% threshold.
,
stats AS (
  SELECT 'customers' AS "table", 1 AS pos, (SELECT count(*) FROM cust_t) AS events,
         (SELECT count(*) FROM cust_t WHERE len(dq_failures) > 0) AS quarantined, (SELECT count(*) FROM cust_hist) AS "rows"
  UNION ALL SELECT 'products', 2, (SELECT count(*) FROM prod_t), (SELECT count(*) FROM prod_t WHERE len(dq_failures) > 0),
         (SELECT count(*) FROM products_live)
  UNION ALL SELECT 'orders', 3, (SELECT count(*) FROM ord_t), (SELECT count(*) FROM ord_t WHERE len(dq_failures) > 0),
         (SELECT count(*) FROM orders_live)
  UNION ALL SELECT 'order_items', 4, (SELECT count(*) FROM item_t), (SELECT count(*) FROM item_t WHERE len(dq_failures) > 0),
         (SELECT count(*) FROM items_live)
),
ranked AS (
  SELECT "table", pos, quarantined, greatest(events, 1) AS base FROM stats
)
SELECT "table" AS worst_table,
  CAST((2 * 100000 * quarantined + base) // (2 * base) AS DOUBLE) / 1000 AS quarantine_pct,
  5.0 AS threshold_pct,
  CASE WHEN 100.0 * quarantined / base <= 5.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ranked
ORDER BY 100.0 * quarantined / base DESC, pos
LIMIT 1
