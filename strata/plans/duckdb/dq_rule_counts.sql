-- Per table and rule: failing changes and all changes.
,
tagged AS (
  SELECT 'customers' AS t, dq_failures FROM cust_t
  UNION ALL SELECT 'products', dq_failures FROM prod_t
  UNION ALL SELECT 'orders', dq_failures FROM ord_t
  UNION ALL SELECT 'order_items', dq_failures FROM item_t
),
rules AS (SELECT table_name, rule_name, min(position) AS position FROM quality_rules GROUP BY table_name, rule_name)
SELECT r.table_name AS "table", r.rule_name AS rule, r.position,
  (SELECT count(*) FROM tagged g WHERE g.t = r.table_name AND list_contains(g.dq_failures, r.rule_name)) AS failures,
  (SELECT count(*) FROM tagged g WHERE g.t = r.table_name) AS events
FROM rules r
