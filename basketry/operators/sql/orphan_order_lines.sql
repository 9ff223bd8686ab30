SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM order_lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
