SELECT product_id, product_name_raw, product_name FROM p
