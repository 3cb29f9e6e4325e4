WITH newest AS (
    SELECT customer_id, name, email, country
    FROM $raw_orders
    WHERE valid_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, row_id DESC) = 1
)
SELECT m.* FROM mart_customers m ANTI JOIN newest USING (customer_id)
UNION ALL
SELECT n.* FROM newest n LEFT JOIN mart_customers USING (customer_id)
