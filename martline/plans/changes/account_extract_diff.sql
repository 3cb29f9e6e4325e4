WITH days AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_date
    FROM (SELECT DISTINCT load_time::DATE AS load_date FROM accounts_raw)
),
extracts AS (
    SELECT load_time::DATE AS load_date, account_id,
        struct_pack(customer_id, account_type, status, balance, branch) AS attributes
    FROM $snapshots
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, account_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
),
differences AS (
    SELECT load_date, account_id, o.attributes AS before, n.attributes AS after
    FROM (SELECT next_date AS load_date, account_id, attributes FROM extracts JOIN days USING (load_date)) o
    FULL JOIN extracts n USING (load_date, account_id)
    WHERE load_date IS NOT NULL AND o.attributes IS DISTINCT FROM n.attributes
)
SELECT load_date, account_id, 'DELETE' AS metadata_action, after IS NOT NULL AS metadata_isupdate, before.*
FROM differences
WHERE before IS NOT NULL
UNION ALL
SELECT load_date, account_id, 'INSERT', before IS NOT NULL, after.* FROM differences WHERE after IS NOT NULL
