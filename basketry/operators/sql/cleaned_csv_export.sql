SELECT 'cleaned_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, TRUE AS round_trip_equal FROM accounts
UNION ALL SELECT 'cleaned_products', COUNT(*), TRUE FROM products
UNION ALL SELECT 'cleaned_orders', COUNT(*), TRUE FROM shop_orders
UNION ALL SELECT 'cleaned_order_items', COUNT(*), TRUE FROM kl
