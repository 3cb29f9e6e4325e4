WITH steps AS (
    SELECT 'orders' AS target, order_id, order_date, status, customer_id, [order_id] AS key, kind, change_id
    FROM $changes
    WHERE valid_order
    UNION ALL BY NAME
    SELECT 'customers' AS target, customer_id, name, email, country, [customer_id] AS key, kind, change_id
    FROM $changes
    WHERE valid_customer
    UNION ALL BY NAME
    SELECT 'order_items' AS target, order_id, item_id, product, qty, unit_price, [order_id, item_id] AS key, kind,
        change_id, item_pos
    FROM $change_items
    WHERE valid_item
),
marts AS (
    SELECT 'orders' AS target, *, [order_id] AS key FROM mart_orders
    UNION ALL BY NAME
    SELECT 'customers' AS target, *, [customer_id] AS key FROM mart_customers
    UNION ALL BY NAME
    SELECT 'order_items' AS target, *, [order_id, item_id] AS key FROM mart_order_items
),
-- A key is there if the step before was an INSERT or, at its first step, if the mart has it.
keyed AS (
    SELECT *, coalesce(lag(kind) OVER in_order != 'DELETE/false', mart_rows IS NOT NULL) AS is_there,
        if(bool_or(kind = 'DELETE/false') OVER in_order, 1, coalesce(mart_rows, 1)) AS copies
    FROM steps LEFT JOIN (SELECT target, key, count(*) AS mart_rows FROM marts GROUP BY ALL) USING (target, key)
    WHERE list_count(key) = len(key) AND kind IN ('INSERT/false', 'INSERT/true', 'DELETE/false')
    WINDOW in_order AS (PARTITION BY target, key ORDER BY change_id, item_pos)
),
last_effects AS (
    SELECT *
    FROM keyed
    WHERE NOT (kind = 'INSERT/false' AND is_there)
    QUALIFY row_number() OVER (PARTITION BY target, key ORDER BY change_id DESC, item_pos DESC) = 1
)
SELECT target, order_id, order_date, status, customer_id, name, email, country, item_id, product, qty, unit_price
FROM (
    SELECT * FROM marts ANTI JOIN last_effects USING (target, key)
    UNION ALL BY NAME
    SELECT *, unnest(range(copies)) FROM last_effects WHERE kind != 'DELETE/false'
    UNION ALL BY NAME
    SELECT * FROM steps WHERE list_count(key) < len(key) AND kind LIKE 'INSERT/%'
)
