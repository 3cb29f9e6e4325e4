(SELECT *, $order_fields FROM orders_raw)
