WITH fields AS (
    SELECT change_id, row_id, kind,
        unnest(['order_id', 'order_date', 'status', 'customer_id', 'name', 'email', 'country', 'item_count']) AS field,
        unnest([
            order_id::VARCHAR, strftime(order_date, '%Y-%m-%d %H:%M:%S'), status, customer_id::VARCHAR,
            name, email, country, item_count::VARCHAR
        ]) AS value
    FROM $changes
)
SELECT change_id, field, row_id, lag(value) OVER in_order AS old_value, value AS new_value
FROM fields
WINDOW in_order AS (PARTITION BY row_id, field ORDER BY change_id)
QUALIFY kind = 'INSERT/true' AND lag(kind) OVER in_order = 'DELETE/true' AND old_value IS DISTINCT FROM new_value
