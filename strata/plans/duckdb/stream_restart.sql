-- Row counts of every table and the quarantine after all input.
,
rejects AS (
  SELECT (SELECT count(*) FROM cust_t WHERE len(dq_failures) > 0) + (SELECT count(*) FROM prod_t WHERE len(dq_failures) > 0)
       + (SELECT count(*) FROM ord_t WHERE len(dq_failures) > 0) + (SELECT count(*) FROM item_t WHERE len(dq_failures) > 0) AS n
)
SELECT 'customers' AS "table", (SELECT count(*) FROM cust_hist) AS "rows"
UNION ALL SELECT 'products', (SELECT count(*) FROM products_live)
UNION ALL SELECT 'orders', (SELECT count(*) FROM orders_live)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM items_live)
UNION ALL SELECT 'quarantine', (SELECT n FROM rejects)
