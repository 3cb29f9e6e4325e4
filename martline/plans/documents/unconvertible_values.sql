WITH fields (source, row_id, field, item_pos, value, failed) AS (
    SELECT 'orders_raw', row_id, unnest(['order_id', 'customer.customer_id', 'order_date']), NULL::INT,
        unnest(doc ->> ['$.order_id', '$.customer.customer_id', '$.order_date']),
        unnest([order_id IS NULL, customer_id IS NULL, order_date IS NULL])
    FROM $raw_orders
    UNION ALL
    SELECT 'orders_raw', row_id, unnest(['items[].item_id', 'items[].qty', 'items[].unit_price']), item_pos,
        unnest(element ->> ['$.item_id', '$.qty', '$.unit_price']),
        unnest([item_id IS NULL, qty IS NULL, unit_price IS NULL])
    FROM $raw_items
    UNION ALL
    SELECT 'accounts_raw', row_id, unnest(['account_id', 'customer_id', 'balance', 'updated_at']), NULL,
        unnest(doc ->> ['$.account_id', '$.customer_id', '$.balance', '$.updated_at']),
        unnest([account_id IS NULL, customer_id IS NULL, balance IS NULL, updated_at IS NULL])
    FROM $snapshots
)
SELECT source, row_id, field, item_pos, value FROM fields WHERE failed AND value IS NOT NULL
