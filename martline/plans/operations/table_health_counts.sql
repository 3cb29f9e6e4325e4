SELECT 'orders_raw' AS metric, count(*) AS row_count FROM orders_raw
UNION ALL SELECT 'order_changes', count(*) FROM order_changes
UNION ALL SELECT 'mart_orders', count(*) FROM mart_orders
UNION ALL SELECT 'mart_customers', count(*) FROM mart_customers
UNION ALL SELECT 'mart_order_items', count(*) FROM mart_order_items
UNION ALL SELECT 'rejected_records', count(*) FROM rejected_records
UNION ALL SELECT 'accounts_raw', count(*) FROM accounts_raw
UNION ALL SELECT 'account_versions', count(*) FROM account_versions
UNION ALL SELECT 'current_versions', count(*) FROM account_versions WHERE is_current
UNION ALL SELECT 'expired_versions', count(*) FROM account_versions WHERE NOT is_current
