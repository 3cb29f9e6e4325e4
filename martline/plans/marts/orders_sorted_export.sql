SELECT rank() OVER (ORDER BY order_id NULLS LAST) AS position, * FROM mart_orders
