WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM (SELECT customer_id, email FROM mart_customers UNION ALL SELECT customer_id, email FROM $raw_orders)
    WHERE customer_id IS NOT NULL
),
linked (customer_id, other) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT l.customer_id, b.customer_id
    FROM linked l JOIN addresses a ON a.customer_id = l.other JOIN addresses b ON b.email = a.email
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM linked GROUP BY customer_id
