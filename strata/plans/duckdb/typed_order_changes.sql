-- Typed orders changes.

SELECT op, ts_ms, lsn, id, customer_id, status, total_amount, created_at, updated_at FROM ord_c
