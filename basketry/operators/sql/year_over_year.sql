, m AS (
  SELECT CAST(year(o.order_ts) AS INTEGER) AS year, CAST(month(o.order_ts) AS INTEGER) AS month, SUM(l.rev) AS revenue
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0
  GROUP BY 1, 2
)
SELECT c.year, c.month, CAST(ROUND(c.revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(pm.revenue, 2) AS DECIMAL(38,2)) AS prev_year_revenue,
       CAST(ROUND((c.revenue - pm.revenue) * 100 / NULLIF(pm.revenue, 0), 2) AS DOUBLE) AS yoy_growth_percent
FROM m c LEFT JOIN m pm ON pm.year = c.year - 1 AND pm.month = c.month
