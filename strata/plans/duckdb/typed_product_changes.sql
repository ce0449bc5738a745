-- Typed products changes.

SELECT op, ts_ms, lsn, id, name, category, price, created_at FROM prod_c
