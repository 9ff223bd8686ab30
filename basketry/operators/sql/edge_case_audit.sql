SELECT 'order_lines' AS table_name, item_id AS row_key, 'orphan_line' AS rule FROM order_lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', item_id, 'discount_out_of_range' FROM order_lines WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL
SELECT 'order_lines', item_id, 'zero_quantity' FROM order_lines WHERE quantity = 0
UNION ALL
SELECT 'shop_orders', order_id, 'future_order' FROM o WHERE order_ts > TIMESTAMP '2026-01-01 00:00:00'
