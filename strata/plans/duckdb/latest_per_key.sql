-- Newest change of every order key, without validation, deletes included.

SELECT id, op, ts_ms, lsn, customer_id, status, total_amount, created_at, updated_at
FROM ord_c WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
