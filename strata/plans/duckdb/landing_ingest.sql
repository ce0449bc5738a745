-- Archive lines as raw-log rows without transport metadata.

SELECT topic, "partition", "offset", kafka_ts, op, ts_ms, "table", lsn, before_json, after_json, ingest_date FROM log WHERE topic IS NULL
