SELECT order_id, order_ts FROM o WHERE order_ts > TIMESTAMP '2026-01-01 00:00:00'
