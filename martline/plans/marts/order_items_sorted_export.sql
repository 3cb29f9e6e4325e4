SELECT rank() OVER (ORDER BY order_id NULLS LAST, item_id NULLS LAST) AS position, * FROM mart_order_items
