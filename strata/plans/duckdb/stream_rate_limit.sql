-- The raw log of a rate-limited ingest equals the uncapped one.

SELECT topic, "partition", "offset", op, ts_ms, "table", lsn FROM log WHERE topic IS NOT NULL
