SELECT item_id, order_id, quantity FROM order_lines WHERE quantity = 0
