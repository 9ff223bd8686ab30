, t AS (
  SELECT o.customer_id, SUM(l.rev) AS revenue
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND o.customer_id <> 'UNKNOWN'
  GROUP BY 1
),
c AS (
  SELECT customer_id, revenue,
         CASE WHEN revenue IS NULL THEN (SELECT SUM(revenue) FROM t)
              ELSE SUM(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum
  FROM t
)
SELECT customer_id, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(cum, 2) AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(ROUND(cum * 100 / NULLIF((SELECT SUM(revenue) FROM t), 0), 2) AS DOUBLE) AS cumulative_percent
FROM c
