WITH customers AS (
    SELECT *
    FROM mart_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY email, name NULLS LAST, country NULLS LAST) = 1
),
items AS (
    SELECT order_id, count(*) AS item_count, sum(qty * unit_price) AS total,
        string_agg(
            (to_json(struct_pack(item_id, product, qty))::VARCHAR)[:-2] || ',"unit_price":' || unit_price || '}', ','
            ORDER BY item_id NULLS LAST, product NULLS LAST, qty, unit_price
        ) AS elements
    FROM (SELECT DISTINCT * FROM mart_order_items)
    GROUP BY order_id
),
heads AS (
    SELECT o.*, email, json_object(
        'order_id', order_id, 'order_date', strftime(order_date, '%Y-%m-%dT%H:%M:%S'), 'status', status,
        'customer', json_object('customer_id', o.customer_id, 'name', name, 'email', email, 'country', country)
    )::VARCHAR AS head
    FROM (SELECT DISTINCT * FROM mart_orders) o LEFT JOIN customers USING (customer_id)
)
SELECT order_id, order_date, status, customer_id, email, coalesce(item_count, 0) AS item_count,
    coalesce(total, 0)::DECIMAL(38, 2) AS total, concat(head[:-2], ',"items":[', elements, ']}') AS document
FROM heads LEFT JOIN items USING (order_id)
