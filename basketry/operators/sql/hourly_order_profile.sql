SELECT CAST(isodow(order_ts) AS INTEGER) AS day_of_week, CAST(hour(order_ts) AS INTEGER) AS hour,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM o WHERE order_ts IS NOT NULL GROUP BY 1, 2
