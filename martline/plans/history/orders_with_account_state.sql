SELECT order_id, order_date, o.customer_id, count(valid_from) AS versions,
    count(*) FILTER (v.status = 'ACTIVE') AS active_versions, sum(balance)::DECIMAL(38, 2) AS total_balance
FROM (SELECT *, row_number() OVER () AS id FROM mart_orders) o
LEFT JOIN account_versions v
    ON v.customer_id = o.customer_id AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
GROUP BY id, order_id, order_date, o.customer_id
