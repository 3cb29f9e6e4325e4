SELECT row_id, item_pos, order_id, order_date, status, customer_id, country, item_id, product, qty, unit_price
FROM $raw_items
