-- Live orders as of 2025-04-15T00:00:00Z.

SELECT * FROM (
  SELECT id, customer_id, status, total_amount, created_at, updated_at FROM (
    SELECT * FROM ord_v WHERE id IS NOT NULL AND ts_ms <= 1744675200000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
  ) WHERE op IS DISTINCT FROM 'd'
)
