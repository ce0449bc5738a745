-- Customer attributes valid at 2025-05-01T00:00:00Z.

SELECT id, name, email, city, tier FROM cust_hist
WHERE effective_from <= TIMESTAMP '2025-05-01 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2025-05-01 00:00:00' < effective_to)
