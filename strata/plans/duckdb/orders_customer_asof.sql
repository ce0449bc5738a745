-- Each live order with the customer's city and tier when it was created.

SELECT o.id AS order_id, o.customer_id, h.city, h.tier
FROM (SELECT *, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS order_time FROM orders_live) o
LEFT JOIN cust_hist h
  ON h.id = o.customer_id AND h.effective_from <= o.order_time
 AND (h.effective_to IS NULL OR o.order_time < h.effective_to)
