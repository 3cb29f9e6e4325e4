SELECT *
FROM (
    SELECT order_id, order_date,
        translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS status,
        customer_id, coalesce(r.email, c.email) AS email, rejected_at
    FROM (SELECT DISTINCT * FROM $rejects WHERE source_table = 'ORDERS_CUSTOMERS') r
    LEFT JOIN (
        SELECT customer_id, min(email) AS email FROM mart_customers GROUP BY ALL HAVING count(DISTINCT email) = 1
    ) c USING (customer_id)
)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND email IS NOT NULL
    AND status IN ('COMPLETED', 'PENDING', 'CANCELLED')
