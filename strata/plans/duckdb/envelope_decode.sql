-- Archive lines decoded, keyed by file name and line number.

SELECT file_name, line_no, op, ts_ms, "table", lsn, before_json, after_json, ingest_date FROM log WHERE topic IS NULL
