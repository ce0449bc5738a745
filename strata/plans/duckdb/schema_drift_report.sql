-- Undeclared and mistyped payload fields per table.
,
imgs AS (
  SELECT "table", img FROM images
  WHERE "table" IN ('customers', 'products', 'orders', 'order_items') AND img IS NOT NULL
),
declared(t, field, kind) AS (VALUES
  ('customers', 'id', 'int'), ('customers', 'name', 's'), ('customers', 'email', 's'), ('customers', 'city', 's'),
  ('customers', 'tier', 's'), ('customers', 'created_at', 's'), ('customers', 'updated_at', 's'),
  ('products', 'id', 'int'), ('products', 'name', 's'), ('products', 'category', 's'), ('products', 'price', 'double'),
  ('products', 'created_at', 's'),
  ('orders', 'id', 'bigint'), ('orders', 'customer_id', 'int'), ('orders', 'status', 's'), ('orders', 'total_amount', 'double'),
  ('orders', 'created_at', 's'), ('orders', 'updated_at', 's'),
  ('order_items', 'id', 'bigint'), ('order_items', 'order_id', 'bigint'), ('order_items', 'product_id', 'int'),
  ('order_items', 'quantity', 'int'), ('order_items', 'unit_price', 'double')
),
keys AS (SELECT "table", unnest(json_keys(img)) AS field FROM imgs),
undeclared AS (
  SELECT k."table", k.field, 'undeclared' AS kind, count(*) AS events
  FROM keys k WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.t = k."table" AND d.field = k.field)
  GROUP BY ALL
),
numeric_values AS (
  SELECT i."table", d.field, d.kind, json_type(i.img, '$.' || d.field) AS jt, json_extract_string(i.img, '$.' || d.field) AS txt
  FROM imgs i JOIN declared d ON d.t = i."table" AND d.kind <> 's'
),
mistyped AS (
  SELECT "table", field, 'mistyped' AS kind, count(*) AS events FROM numeric_values
  WHERE jt IS NOT NULL AND jt <> 'NULL' AND NOT (
    (kind = 'int' AND jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS INTEGER) IS NOT NULL)
    OR (kind = 'bigint' AND jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS BIGINT) IS NOT NULL)
    OR (kind = 'double' AND jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
  GROUP BY ALL
)
SELECT * FROM undeclared UNION ALL SELECT * FROM mistyped
