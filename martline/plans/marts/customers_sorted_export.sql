SELECT rank() OVER (ORDER BY customer_id NULLS LAST) AS position, * FROM mart_customers
