WITH profiles AS (
    SELECT *, struct_pack(name, email, country) AS tracked
    FROM $raw_orders
    WHERE valid_customer AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id DESC) = 1
),
openings AS (
    SELECT * FROM profiles
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, name, email, country, order_date AS valid_from,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS valid_to, valid_to IS NULL AS is_current
FROM openings
