SELECT strftime(order_ts, '%Y-%m') AS order_month, CAST(COUNT(*) AS BIGINT) AS total_orders
FROM o
WHERE order_ts >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
ORDER BY 1 DESC
