-- Bus records delivered after a newer change of the same key had already arrived.
,
bus_ids AS (
  SELECT topic, "partition", "offset", kafka_ts, "table", ts_ms, lsn,
    CASE WHEN "table" IN ('customers', 'products')
           THEN CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(TRY_CAST(json_extract_string(img, '$.id') AS INTEGER) AS BIGINT) END
         ELSE CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END
    END AS id
  FROM images
  WHERE topic IS NOT NULL AND "table" IN (SELECT table_name FROM table_registry) AND ts_ms IS NOT NULL
),
seen AS (
  SELECT *,
    max(ts_ms * 0 + 1) OVER w AS has_prior,
    max(struct_pack(t := ts_ms, l := coalesce(lsn, -9223372036854775808))) OVER w AS prior
  FROM bus_ids WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY "table", id ORDER BY kafka_ts, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, "partition", "offset", "table", id, ts_ms, lsn, prior.t - ts_ms AS behind_ms
FROM seen
WHERE has_prior IS NOT NULL AND prior > struct_pack(t := ts_ms, l := coalesce(lsn, -9223372036854775808))
