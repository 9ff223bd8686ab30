SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM kl
