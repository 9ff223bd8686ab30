SELECT 'cleaned_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM accounts
UNION ALL SELECT 'cleaned_products', COUNT(*) FROM products
UNION ALL SELECT 'cleaned_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'cleaned_order_items', COUNT(*) FROM kl
UNION ALL SELECT 'orphan_items', (SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM kl)
UNION ALL SELECT 'issue_report', 9
