, d AS (
  SELECT o.region_code, CAST(o.order_ts AS DATE) AS order_date, SUM(l.rev) AS daily
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0
  GROUP BY 1, 2
)
SELECT region_code, order_date,
       CAST(ROUND(daily, 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(ROUND(SUM(daily) OVER (PARTITION BY region_code ORDER BY order_date NULLS FIRST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS running_total
FROM d
