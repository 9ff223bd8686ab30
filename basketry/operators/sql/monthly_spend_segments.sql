, m AS (
  SELECT o.customer_id, strftime(o.order_ts, '%Y-%m') AS order_month, SUM(l.rev) AS spend
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND o.customer_id <> 'UNKNOWN'
  GROUP BY 1, 2
)
SELECT order_month,
       CASE WHEN spend > 10000 THEN 'High' WHEN spend >= 5000 THEN 'Medium' ELSE 'Low' END AS customer_segment,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM m GROUP BY 1, 2
ORDER BY order_month DESC NULLS LAST, customer_segment
