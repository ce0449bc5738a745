-- Live orders after every valid change in change order.

SELECT * FROM orders_live
