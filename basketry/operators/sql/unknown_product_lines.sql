SELECT item_id, order_id, product_id FROM order_lines
WHERE product_id NOT IN (SELECT product_id FROM products)
