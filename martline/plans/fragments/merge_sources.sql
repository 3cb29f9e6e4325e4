(
    SELECT 'orders' AS target, order_id, NULL::BIGINT AS customer_id, NULL::BIGINT AS item_id, kind, change_id,
        (SELECT count(*) FROM mart_orders m WHERE m.order_id = c.order_id) AS mart_rows
    FROM $changes c
    WHERE valid_order
    UNION ALL
    SELECT 'customers', NULL, customer_id, NULL, kind, max(change_id),
        (SELECT count(*) FROM mart_customers m WHERE m.customer_id = c.customer_id)
    FROM $changes c
    WHERE valid_customer
    GROUP BY customer_id, name, email, country, kind
    UNION ALL
    SELECT 'order_items', order_id, NULL, item_id, kind, change_id,
        (SELECT count(*) FROM mart_order_items m WHERE m.order_id = c.order_id AND m.item_id = c.item_id)
    FROM $change_items c
    WHERE valid_item
)
