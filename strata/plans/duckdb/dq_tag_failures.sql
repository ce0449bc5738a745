-- Orders changes with the rules each violates, in declaration order.

SELECT op, ts_ms, lsn, id, status, total_amount, customer_id, dq_failures FROM ord_t
