SELECT 'accounts' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_values FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_name' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_name) AS BIGINT) AS null_values FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(email) AS BIGINT) AS null_values FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'registration_date' AS column_name, 'date' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(registration_date) AS BIGINT) AS null_values FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_type' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_type) AS BIGINT) AS null_values FROM accounts
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(product_name) AS BIGINT) AS null_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(category) AS BIGINT) AS null_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategory' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(subcategory) AS BIGINT) AS null_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, 'decimal(12,2)' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(cost_price) AS BIGINT) AS null_values FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_date) AS BIGINT) AS null_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS null_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'region_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(region_code) AS BIGINT) AS null_values FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(item_id) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, 'decimal(12,2)' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(unit_price) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_percent' AS column_name, 'decimal(5,2)' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(discount_percent) AS BIGINT) AS null_values FROM order_lines
UNION ALL
SELECT 'status_updates' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_values FROM status_updates
UNION ALL
SELECT 'status_updates' AS table_name, 'status' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS null_values FROM status_updates
UNION ALL
SELECT 'status_updates' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(updated_at) AS BIGINT) AS null_values FROM status_updates
UNION ALL
SELECT 'status_updates' AS table_name, 'received_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(received_at) AS BIGINT) AS null_values FROM status_updates
UNION ALL
SELECT 'status_updates' AS table_name, 'source' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(source) AS BIGINT) AS null_values FROM status_updates
