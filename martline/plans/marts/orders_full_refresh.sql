WITH latest AS (
    SELECT *
    FROM $raw_orders
    WHERE valid_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_time DESC, row_id DESC) = 1
)
SELECT 'orders' AS target, order_id, order_date, status, customer_id FROM latest
UNION ALL BY NAME
SELECT 'customers' AS target, customer_id, name, email, country
FROM $raw_orders
WHERE valid_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, row_id DESC) = 1
UNION ALL BY NAME
SELECT 'order_items' AS target, order_id, item_id, product, qty, unit_price
FROM $raw_items
WHERE row_id IN (SELECT row_id FROM latest) AND item_id IS NOT NULL AND valid_item
QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY item_pos DESC) = 1
