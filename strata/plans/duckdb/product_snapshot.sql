-- Live products.

SELECT * FROM products_live
