SELECT 'shop_orders' AS table_name, 'missing_customer' AS rule,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'date_not_first_format',
       COUNT(*) FILTER (WHERE order_ts IS NULL OR NOT regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')) FROM o
UNION ALL
SELECT 'shop_orders', 'date_unparseable', COUNT(*) FILTER (WHERE order_ts IS NULL) FROM o
UNION ALL
SELECT 'shop_orders', 'future_order', COUNT(*) FILTER (WHERE order_ts > TIMESTAMP '2026-01-01 00:00:00') FROM o
UNION ALL
SELECT 'products', 'name_changed', COUNT(*) FILTER (WHERE product_name IS DISTINCT FROM product_name_raw) FROM p
UNION ALL
SELECT 'accounts', 'invalid_email',
       COUNT(*) FILTER (WHERE email IS NULL OR NOT regexp_full_match(email, '[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+')) FROM accounts
UNION ALL
SELECT 'order_lines', 'orphan_line',
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_lines
UNION ALL
SELECT 'order_lines', 'discount_out_of_range', COUNT(*) FILTER (WHERE discount_percent < 0 OR discount_percent > 100) FROM order_lines
UNION ALL
SELECT 'order_lines', 'zero_quantity', COUNT(*) FILTER (WHERE quantity = 0) FROM order_lines
