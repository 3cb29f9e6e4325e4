(
    -- The content of a document is the sorted list of its places and values, with all numbers spelled alike.
    SELECT row_id, load_time, order_id, (
        SELECT list_sort(list((
            fullkey,
            CASE
                WHEN type IN ('OBJECT', 'ARRAY', 'NULL') THEN type
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (atom ->> '$')::DECIMAL(38, 12)::VARCHAR
                ELSE atom::VARCHAR
            END
        )))
        FROM json_tree(doc)
    ) AS content
    FROM $raw_orders
)
