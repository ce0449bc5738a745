-- Images of all customers records, without the personal data of deleted customers.
,
due AS (
  SELECT id FROM (SELECT * FROM cust_v WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1) WHERE op = 'd'
),
records AS (
  SELECT op, ts_ms, lsn, before_json, after_json,
    TRY_CAST(json_extract_string(before_json, '$.id') AS INTEGER) IN (SELECT id FROM due) AS b,
    TRY_CAST(json_extract_string(after_json, '$.id') AS INTEGER) IN (SELECT id FROM due) AS a
  FROM log WHERE "table" = 'customers'
),
sides AS (
  SELECT op, ts_ms, lsn, coalesce(a, false) OR coalesce(b, false) AS gone, 'before' AS image, before_json AS j FROM records
  UNION ALL SELECT op, ts_ms, lsn, coalesce(a, false) OR coalesce(b, false), 'after', after_json FROM records
)
SELECT op, ts_ms, lsn, image,
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
  CASE WHEN NOT gone AND json_type(j, '$.name') <> 'NULL' THEN json_extract_string(j, '$.name') END AS name,
  CASE WHEN NOT gone AND json_type(j, '$.email') <> 'NULL' THEN json_extract_string(j, '$.email') END AS email,
  CASE WHEN json_type(j, '$.city') <> 'NULL' THEN json_extract_string(j, '$.city') END AS city,
  CASE WHEN json_type(j, '$.tier') <> 'NULL' THEN json_extract_string(j, '$.tier') END AS tier,
  CASE WHEN NOT gone AND json_type(j, '$.phone') <> 'NULL' THEN json_extract_string(j, '$.phone') END AS phone
FROM sides WHERE j IS NOT NULL
