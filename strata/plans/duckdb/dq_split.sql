-- Per table: changes, valid and rejected.
,
tagged AS (
  SELECT 'customers' AS t, dq_failures FROM cust_t
  UNION ALL SELECT 'products', dq_failures FROM prod_t
  UNION ALL SELECT 'orders', dq_failures FROM ord_t
  UNION ALL SELECT 'order_items', dq_failures FROM item_t
)
SELECT t AS "table", count(*) AS events, count(*) FILTER (WHERE len(dq_failures) = 0) AS valid,
       count(*) FILTER (WHERE len(dq_failures) > 0) AS rejected
FROM tagged GROUP BY t
