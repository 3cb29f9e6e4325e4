WITH source AS (SELECT * FROM $change_items WHERE valid_item),
deciding AS (
    SELECT * FROM source WHERE kind IN ('DELETE/false', 'INSERT/true')
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY change_id DESC, item_pos DESC) = 1
)
SELECT m.* FROM mart_order_items m ANTI JOIN deciding USING (order_id, item_id)
UNION ALL
SELECT order_id, item_id, d.product, d.qty, d.unit_price
FROM mart_order_items JOIN deciding d USING (order_id, item_id)
WHERE kind = 'INSERT/true'
UNION ALL
SELECT order_id, item_id, product, qty, unit_price
FROM source ANTI JOIN mart_order_items USING (order_id, item_id)
WHERE metadata_action = 'INSERT'
