-- Load statistics of a full rebuild.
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
)
SELECT "table", events, quarantined, "rows" FROM stats
UNION ALL
SELECT NULL, (SELECT count(*) FROM log WHERE "table" IS NULL OR "table" NOT IN (SELECT table_name FROM table_registry)), 0, 0
