SELECT upper(status) AS status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM status_updates GROUP BY 1
