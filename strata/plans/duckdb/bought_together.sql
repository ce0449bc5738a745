-- Pairs of products in the same order, with the lift over chance.
,
held AS (SELECT DISTINCT order_id, product_id FROM items_live WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets * (SELECT count(DISTINCT order_id) FROM held) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
