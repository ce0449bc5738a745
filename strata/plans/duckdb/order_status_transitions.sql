-- Status changes between consecutive valid non-delete changes of an order.

SELECT p_status AS from_status, status AS to_status, count(*) AS transitions
FROM (
  SELECT *, lag(op) OVER w AS p_op, lag(status) OVER w AS p_status, row_number() OVER w AS rn
  FROM ord_v WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, lsn ASC NULLS FIRST)
)
WHERE rn > 1 AND op <> 'd' AND p_op <> 'd' AND p_status IS DISTINCT FROM status
GROUP BY ALL
