-- Valid customer changes without no-op updates.

SELECT id, op, ts_ms, lsn, name, email, city, tier, updated_at FROM cust_kept
