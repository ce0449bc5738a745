-- Typed order_items changes.

SELECT op, ts_ms, lsn, id, order_id, product_id, quantity, unit_price FROM item_c
