-- Live order items.

SELECT * FROM items_live
