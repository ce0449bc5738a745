-- Current rows whose referenced parent is not live.

SELECT 'orders' AS child_table, o.id AS child_id, 'customers' AS parent_table, CAST(o.customer_id AS BIGINT) AS parent_id
FROM orders_live o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_hist c WHERE c.is_current AND c.id = o.customer_id)
UNION ALL
SELECT 'order_items', i.id, 'orders', i.order_id
FROM items_live i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_live o WHERE o.id = i.order_id)
UNION ALL
SELECT 'order_items', i.id, 'products', CAST(i.product_id AS BIGINT)
FROM items_live i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_live p WHERE p.id = i.product_id)
