WITH completed AS (
    SELECT *, (SELECT min(country) FROM mart_customers c WHERE c.customer_id = o.customer_id) AS country
    FROM mart_orders o
    WHERE status = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date NULLS LAST, customer_id) = 1
)
SELECT order_date::DATE AS order_day, country, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, coalesce(sum(qty), 0)::BIGINT AS units,
    coalesce(sum(qty * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM completed LEFT JOIN (SELECT DISTINCT * FROM mart_order_items) USING (order_id)
GROUP BY ALL
