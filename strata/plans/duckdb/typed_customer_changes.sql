-- Typed customers changes.

SELECT op, ts_ms, lsn, id, name, email, city, tier, created_at, updated_at FROM cust_c
