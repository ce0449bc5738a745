-- Current customer versions.

SELECT * FROM cust_hist WHERE is_current
