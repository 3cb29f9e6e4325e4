WITH corrected AS (
    SELECT order_id, order_date,
        translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS mended, customer_id
    FROM $raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        AND mended IN ('COMPLETED', 'PENDING', 'CANCELLED') AND mended != status
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1
)
SELECT m.* FROM mart_orders m ANTI JOIN corrected USING (order_id)
UNION ALL
SELECT c.* FROM corrected c LEFT JOIN mart_orders USING (order_id)
