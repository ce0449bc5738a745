-- Type 2 history of customers.

SELECT * FROM cust_hist
