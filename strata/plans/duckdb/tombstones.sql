-- Keys whose newest valid change is a delete.
,
cust_state AS (
  SELECT * FROM cust_v WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
)
SELECT 'customers' AS "table", CAST(id AS BIGINT) AS id, make_timestamp(ts_ms * 1000) AS deleted_at, lsn FROM cust_state WHERE op = 'd'
UNION ALL SELECT 'products', CAST(id AS BIGINT), make_timestamp(ts_ms * 1000), lsn FROM prod_state WHERE op = 'd'
UNION ALL SELECT 'orders', id, make_timestamp(ts_ms * 1000), lsn FROM ord_state WHERE op = 'd'
UNION ALL SELECT 'order_items', id, make_timestamp(ts_ms * 1000), lsn FROM item_state WHERE op = 'd'
