SELECT 'cleaned_customers' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(NULL AS VARCHAR) AS error FROM accounts
UNION ALL SELECT 'cleaned_products', 'loaded', COUNT(*), NULL FROM products
UNION ALL SELECT 'cleaned_orders', 'loaded', COUNT(*), NULL FROM shop_orders
UNION ALL SELECT 'cleaned_order_items', 'loaded', COUNT(*), NULL FROM kl
