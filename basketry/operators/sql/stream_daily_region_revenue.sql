SELECT o.region_code, CAST(o.order_ts AS DATE) AS order_date, CAST(ROUND(SUM(l.rev), 2) AS DECIMAL(38,2)) AS daily_revenue
FROM o JOIN l USING (order_id)
WHERE l.quantity > 0
GROUP BY 1, 2
