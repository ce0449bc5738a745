-- The decoded log of both sources (compaction changes no row).

SELECT topic, "partition", "offset", kafka_ts, op, ts_ms, "table", lsn, before_json, after_json, ingest_date FROM log
