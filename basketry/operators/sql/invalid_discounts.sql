SELECT item_id, discount_percent FROM order_lines WHERE discount_percent < 0 OR discount_percent > 100
