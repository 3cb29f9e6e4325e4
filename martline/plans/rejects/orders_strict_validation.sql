WITH documents AS (
    SELECT row_id, NULL::INT AS item_pos, order_id,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'Not an object'
            WHEN document_fault IS NOT NULL THEN document_fault
            WHEN status IS NULL THEN 'Invalid status value'
            ELSE 'Accepted'
        END AS outcome
    FROM $raw_orders
)
SELECT * FROM documents
UNION ALL
SELECT i.row_id, i.item_pos, i.order_id,
    CASE
        WHEN d.outcome != 'Accepted' THEN 'Order rejected'
        WHEN item_id IS NULL THEN 'Missing item_id'
        WHEN qty IS NULL OR qty <= 0 THEN 'Invalid quantity'
        WHEN unit_price IS NULL THEN 'Missing unit_price'
        WHEN unit_price < 0 THEN 'Negative unit_price'
        ELSE 'Accepted'
    END
FROM $raw_items i JOIN documents d USING (row_id)
