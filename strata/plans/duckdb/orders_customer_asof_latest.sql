-- Each live order with the customer's city and tier in force at its last update.

SELECT o.id AS order_id, o.customer_id, o.total_amount, o.update_time, h.city, h.tier
FROM (SELECT *, timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) AS update_time FROM orders_live) o
LEFT JOIN cust_hist h
  ON h.id = o.customer_id AND h.effective_from <= o.update_time
 AND (h.effective_to IS NULL OR o.update_time < h.effective_to)
