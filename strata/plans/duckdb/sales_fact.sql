-- Each live item of a live order with the attributes and list price in force when it was ordered.

SELECT i.id AS item_id, i.order_id, o.order_time, o.status, o.customer_id, h.city, h.tier, i.product_id, p.category, i.quantity, i.unit_price,
       l.price AS list_price, CAST(round(CAST(CAST(i.quantity * i.unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount
FROM items_live i
JOIN (SELECT *, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS order_time FROM orders_live) o ON o.id = i.order_id
LEFT JOIN products_live p ON p.id = i.product_id
LEFT JOIN cust_hist h ON h.id = o.customer_id AND h.effective_from <= o.order_time AND (h.effective_to IS NULL OR o.order_time < h.effective_to)
LEFT JOIN prod_hist l ON l.id = i.product_id AND l.effective_from <= o.order_time AND (l.effective_to IS NULL OR o.order_time < l.effective_to)
