-- Orders inserted, deleted or updated between 2025-04-01 and 2025-05-01 (UTC).
,
a AS (
  SELECT id, customer_id, status, total_amount, created_at, updated_at FROM (
    SELECT * FROM ord_v WHERE id IS NOT NULL AND ts_ms <= 1743465600000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
  ) WHERE op IS DISTINCT FROM 'd'
),
b AS (
  SELECT id, customer_id, status, total_amount, created_at, updated_at FROM (
    SELECT * FROM ord_v WHERE id IS NOT NULL AND ts_ms <= 1746057600000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
  ) WHERE op IS DISTINCT FROM 'd'
)
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
  a.status AS status_t1, b.status AS status_t2
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR NOT (a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.status IS NOT DISTINCT FROM b.status
           AND a.total_amount IS NOT DISTINCT FROM b.total_amount AND a.created_at IS NOT DISTINCT FROM b.created_at
           AND a.updated_at IS NOT DISTINCT FROM b.updated_at)
