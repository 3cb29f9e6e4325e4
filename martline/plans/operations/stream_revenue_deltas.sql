WITH amounts AS (
    SELECT change_id, sum(qty * unit_price) AS amount FROM $change_items WHERE valid_item GROUP BY change_id
)
SELECT order_date::DATE AS order_day, status, sum(if(metadata_action = 'INSERT', 1, -1))::BIGINT AS order_delta,
    coalesce(sum(if(metadata_action = 'INSERT', amount, -amount)), 0)::DECIMAL(38, 2) AS revenue_delta
FROM $changes LEFT JOIN amounts USING (change_id)
WHERE valid_order AND metadata_action IN ('INSERT', 'DELETE')
GROUP BY ALL
