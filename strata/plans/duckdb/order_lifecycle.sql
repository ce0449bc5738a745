-- First time each order reached each status, and whether it is deleted.

SELECT v.id,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'placed') * 1000) AS placed_at,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'paid') * 1000) AS paid_at,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'shipped') * 1000) AS shipped_at,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'delivered') * 1000) AS delivered_at,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'cancelled') * 1000) AS cancelled_at,
  make_timestamp(min(v.ts_ms) FILTER (WHERE v.op <> 'd' AND v.status = 'refunded') * 1000) AS refunded_at,
  any_value(s.op = 'd') AS deleted
FROM ord_v v JOIN ord_state s ON v.id = s.id
WHERE v.id IS NOT NULL
GROUP BY v.id
