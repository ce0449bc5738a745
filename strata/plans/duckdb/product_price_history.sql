-- Type 2 price history of products.

SELECT * FROM prod_hist
