SELECT row_id, order_id, load_time
FROM $order_contents
WINDOW copies AS (PARTITION BY content ORDER BY load_time, row_id)
QUALIFY order_id IS NULL OR (lag(load_time) OVER copies >= load_time - INTERVAL 24 HOUR) IS NOT TRUE
