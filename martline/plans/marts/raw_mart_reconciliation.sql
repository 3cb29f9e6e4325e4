WITH expected AS (
    SELECT *
    FROM $raw_orders
    WHERE valid_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_time DESC, row_id DESC) = 1
)
SELECT order_id,
    CASE
        WHEN count(m.order_id) = 0 THEN 'missing_in_mart'
        WHEN count(e.row_id) = 0 THEN 'missing_in_raw'
        WHEN bool_and(
            (m.order_date, m.status, m.customer_id) IS NOT DISTINCT FROM (e.order_date, e.status, e.customer_id)
        ) THEN 'match'
        ELSE 'differs'
    END AS finding,
    count(m.order_id) AS mart_rows, max(e.row_id) AS raw_row_id
FROM expected e FULL JOIN mart_orders m USING (order_id)
GROUP BY order_id
