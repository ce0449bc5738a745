-- Live orders as if every change had been repaired before the rules.
,
mended AS (
  SELECT op, ts_ms, lsn,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(img, '$.customer_id') <> 'NULL' AND regexp_full_match(json_extract_string(img, '$.customer_id'), '-?(0|[1-9][0-9]*)')
         THEN TRY_CAST(json_extract_string(img, '$.customer_id') AS INTEGER) END AS customer_id,
    CASE WHEN json_type(img, '$.status') <> 'NULL' THEN json_extract_string(img, '$.status') END AS sent,
    CASE WHEN json_type(img, '$.total_amount') <> 'NULL' AND regexp_full_match(json_extract_string(img, '$.total_amount'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(img, '$.total_amount') AS DOUBLE) END AS total_amount,
    CASE WHEN json_type(img, '$.created_at') <> 'NULL' THEN json_extract_string(img, '$.created_at') END AS created_at,
    CASE WHEN json_type(img, '$.updated_at') <> 'NULL' THEN json_extract_string(img, '$.updated_at') END AS updated_at
  FROM images WHERE "table" = 'orders'
),
checked AS (
  SELECT m.*, lower(trim(sent, ' ')) AS good_status,
         EXISTS (SELECT 1 FROM ord_v v WHERE v.id = m.id AND v.ts_ms IS NOT DISTINCT FROM m.ts_ms AND v.lsn IS NOT DISTINCT FROM m.lsn) AS was_valid
  FROM mended m
),
good AS (
  SELECT * FROM checked WHERE id IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND customer_id IS NOT NULL AND total_amount >= 0
    AND good_status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded')))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
)
SELECT id, customer_id, good_status AS status, total_amount, created_at, updated_at, NOT was_valid AS repaired FROM good WHERE op IS DISTINCT FROM 'd'
