WITH RECURSIVE nodes (row_id, load_time, path, node) AS (
    SELECT row_id, load_time, '$', raw_data::JSON FROM orders_raw WHERE json_valid(raw_data)
    UNION ALL
    SELECT row_id, load_time, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(node), 'NULL'))
    END AS json_type,
    count(DISTINCT row_id) AS documents, min(load_time) AS first_seen, max(load_time) AS last_seen
FROM nodes
GROUP BY ALL
