WITH fields AS (
    SELECT unnest([
        'order_id', 'order_date', 'status', 'customer', 'items',
        'customer.customer_id', 'customer.name', 'customer.email', 'customer.country',
        'items[].item_id', 'items[].product', 'items[].qty', 'items[].unit_price'
    ]) AS field
),
records AS (
    SELECT false AS is_item, doc FROM $raw_orders
    UNION ALL
    SELECT true, element FROM $raw_items
),
found AS (
    SELECT field, is_item, json_type(doc, '$.' || replace(field, 'items[].', '')) AS json_type
    FROM fields LEFT JOIN records ON is_item = starts_with(field, 'items[]')
)
SELECT field,
    count(is_item) FILTER (json_type IS NULL) AS absent,
    count(is_item) FILTER (json_type = 'NULL') AS json_null,
    count(is_item) FILTER (json_type != 'NULL') AS present
FROM found
GROUP BY field
