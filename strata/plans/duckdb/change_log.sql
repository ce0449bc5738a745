-- Shared definitions for the DuckDB statements of this folder: the change log
-- of both sources decoded, each table's changes typed and checked against its
-- rules, the folded current tables and the Type 2 histories. Each statement
-- file appends its own definitions and final SELECT to these.
raw AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS kafka_ts,
         CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no, decode(value) AS v
  FROM change_feed
  WHERE topic IN ('shop.public.customers', 'shop.public.products', 'shop.public.orders', 'shop.public.order_items')
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, file_name, line_no, value FROM envelope_files
),
parsed AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j FROM raw
),
log AS (
  SELECT topic, "partition", "offset", kafka_ts, file_name, line_no,
    json_extract_string(j, '$.op') AS op,
    TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) AS ts_ms,
    json_extract_string(j, '$.source.table') AS "table",
    TRY_CAST(json_extract_string(j, '$.source.lsn') AS BIGINT) AS lsn,
    CASE WHEN coalesce(json_type(j, '$.before'), 'NULL') <> 'NULL' THEN CAST(json_extract(j, '$.before') AS VARCHAR) END AS before_json,
    CASE WHEN coalesce(json_type(j, '$.after'), 'NULL') <> 'NULL' THEN CAST(json_extract(j, '$.after') AS VARCHAR) END AS after_json,
    DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) / 86400000) AS INTEGER) AS ingest_date
  FROM parsed
),
images AS (
  SELECT *, CASE WHEN op = 'd' THEN before_json ELSE after_json END AS img FROM log
),
cust_c AS (
  SELECT op, ts_ms, lsn,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(img, '$.name') <> 'NULL' THEN json_extract_string(img, '$.name') END AS name,
    CASE WHEN json_type(img, '$.email') <> 'NULL' THEN json_extract_string(img, '$.email') END AS email,
    CASE WHEN json_type(img, '$.city') <> 'NULL' THEN json_extract_string(img, '$.city') END AS city,
    CASE WHEN json_type(img, '$.tier') <> 'NULL' THEN json_extract_string(img, '$.tier') END AS tier,
    CASE WHEN json_type(img, '$.created_at') <> 'NULL' THEN json_extract_string(img, '$.created_at') END AS created_at,
    CASE WHEN json_type(img, '$.updated_at') <> 'NULL' THEN json_extract_string(img, '$.updated_at') END AS updated_at
  FROM images WHERE "table" = 'customers'
),
prod_c AS (
  SELECT op, ts_ms, lsn,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(img, '$.name') <> 'NULL' THEN json_extract_string(img, '$.name') END AS name,
    CASE WHEN json_type(img, '$.category') <> 'NULL' THEN json_extract_string(img, '$.category') END AS category,
    CASE WHEN json_type(img, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(img, '$.created_at') <> 'NULL' THEN json_extract_string(img, '$.created_at') END AS created_at
  FROM images WHERE "table" = 'products'
),
ord_c AS (
  SELECT op, ts_ms, lsn,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(img, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.customer_id') AS INTEGER) END AS customer_id,
    CASE WHEN json_type(img, '$.status') <> 'NULL' THEN json_extract_string(img, '$.status') END AS status,
    CASE WHEN json_type(img, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.total_amount') AS DOUBLE) END AS total_amount,
    CASE WHEN json_type(img, '$.created_at') <> 'NULL' THEN json_extract_string(img, '$.created_at') END AS created_at,
    CASE WHEN json_type(img, '$.updated_at') <> 'NULL' THEN json_extract_string(img, '$.updated_at') END AS updated_at
  FROM images WHERE "table" = 'orders'
),
item_c AS (
  SELECT op, ts_ms, lsn,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(img, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN json_type(img, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.product_id') AS INTEGER) END AS product_id,
    CASE WHEN json_type(img, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(img, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.unit_price') AS DOUBLE) END AS unit_price
  FROM images WHERE "table" = 'order_items'
),
cust_t AS (
  SELECT *, CASE WHEN op = 'd' THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) THEN 'email_format' END,
    CASE WHEN NOT coalesce(op IN ('c', 'r', 'u', 'd'), false) THEN 'op_known' END], lambda x: x IS NOT NULL) END AS dq_failures
  FROM cust_c
),
prod_t AS (
  SELECT *, CASE WHEN op = 'd' THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN NOT coalesce(price > 0, false) THEN 'price_positive' END,
    CASE WHEN NOT coalesce(op IN ('c', 'r', 'u', 'd'), false) THEN 'op_known' END], lambda x: x IS NOT NULL) END AS dq_failures
  FROM prod_c
),
ord_t AS (
  SELECT *, CASE WHEN op = 'd' THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_fk_present' END,
    CASE WHEN NOT coalesce(total_amount >= 0, false) THEN 'amount_non_negative' END,
    CASE WHEN NOT coalesce(status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded'), false) THEN 'status_known' END,
    CASE WHEN NOT coalesce(op IN ('c', 'r', 'u', 'd'), false) THEN 'op_known' END], lambda x: x IS NOT NULL) END AS dq_failures
  FROM ord_c
),
item_t AS (
  SELECT *, CASE WHEN op = 'd' THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_positive' END,
    CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'unit_price_positive' END,
    CASE WHEN NOT coalesce(op IN ('c', 'r', 'u', 'd'), false) THEN 'op_known' END], lambda x: x IS NOT NULL) END AS dq_failures
  FROM item_c
),
cust_v AS (SELECT * EXCLUDE (dq_failures) FROM cust_t WHERE len(dq_failures) = 0),
prod_v AS (SELECT * EXCLUDE (dq_failures) FROM prod_t WHERE len(dq_failures) = 0),
ord_v AS (SELECT * EXCLUDE (dq_failures) FROM ord_t WHERE len(dq_failures) = 0),
item_v AS (SELECT * EXCLUDE (dq_failures) FROM item_t WHERE len(dq_failures) = 0),
ord_state AS (
  SELECT * FROM ord_v WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
),
prod_state AS (
  SELECT * FROM prod_v WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
),
item_state AS (
  SELECT * FROM item_v WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
),
orders_live AS (
  SELECT id, customer_id, status, total_amount, created_at, updated_at FROM ord_state WHERE op IS DISTINCT FROM 'd'
),
products_live AS (
  SELECT id, name, category, price, created_at FROM prod_state WHERE op IS DISTINCT FROM 'd'
),
items_live AS (
  SELECT id, order_id, product_id, quantity, unit_price FROM item_state WHERE op IS DISTINCT FROM 'd'
),
cust_seq AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(op) OVER w AS p_op, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email,
    lag(city) OVER w AS p_city, lag(tier) OVER w AS p_tier
  FROM cust_v WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, lsn ASC NULLS FIRST)
),
cust_kept AS (
  SELECT * FROM cust_seq
  WHERE op = 'd' OR rn = 1 OR p_op = 'd'
     OR NOT (p_name IS NOT DISTINCT FROM name AND p_email IS NOT DISTINCT FROM email
             AND p_city IS NOT DISTINCT FROM city AND p_tier IS NOT DISTINCT FROM tier)
),
cust_hist AS (
  SELECT id, name, email, city, tier, created_at, updated_at,
    make_timestamp(ts_ms * 1000) AS effective_from,
    make_timestamp(nx * 1000) AS effective_to,
    has_next IS NULL AS is_current
  FROM (
    SELECT *, lead(ts_ms) OVER w2 AS nx, lead(1) OVER w2 AS has_next FROM cust_kept
    WINDOW w2 AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, lsn ASC NULLS FIRST)
  )
  WHERE op IS DISTINCT FROM 'd'
),
prod_seq AS (
  SELECT *, row_number() OVER w AS rn, lag(op) OVER w AS p_op, lag(price) OVER w AS p_price
  FROM prod_v WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, lsn ASC NULLS FIRST)
),
prod_hist AS (
  SELECT id, name, category, price,
    make_timestamp(ts_ms * 1000) AS effective_from,
    make_timestamp(nx * 1000) AS effective_to,
    has_next IS NULL AS is_current
  FROM (
    SELECT *, lead(ts_ms) OVER w2 AS nx, lead(1) OVER w2 AS has_next
    FROM (SELECT * FROM prod_seq WHERE op = 'd' OR rn = 1 OR p_op = 'd' OR NOT (p_price IS NOT DISTINCT FROM price))
    WINDOW w2 AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, lsn ASC NULLS FIRST)
  )
  WHERE op IS DISTINCT FROM 'd'
)
