-- One row per distinct change of the decoded log, with the number of copies.
SELECT "table", op, ts_ms, lsn, before_json, after_json, ingest_date, count(*) AS copies
FROM log
GROUP BY ALL
