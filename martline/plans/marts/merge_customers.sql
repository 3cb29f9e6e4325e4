WITH source AS (
    SELECT customer_id, name, email, country, kind, max(change_id) AS change_id
    FROM $changes
    WHERE valid_customer
    GROUP BY ALL
),
deciding AS (
    SELECT * FROM source WHERE kind IN ('DELETE/false', 'INSERT/true')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
)
SELECT m.* FROM mart_customers m ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT customer_id, d.name, d.email, d.country
FROM mart_customers JOIN deciding d USING (customer_id)
WHERE kind = 'INSERT/true'
UNION ALL
SELECT customer_id, name, email, country
FROM source ANTI JOIN mart_customers USING (customer_id)
WHERE kind LIKE 'INSERT/%'
