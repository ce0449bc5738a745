-- Live products as snapshot envelopes (op 'r', ts_ms 1748736000000, lsn 0).
SELECT id, CAST(json_object(
  'before', NULL,
  'after', json_object('id', id, 'name', name, 'category', category, 'price', price, 'created_at', created_at),
  'source', json_object('table', 'products', 'lsn', 0),
  'op', 'r',
  'ts_ms', 1748736000000) AS VARCHAR) AS value
FROM products_live
