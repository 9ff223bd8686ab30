, j AS (
  SELECT CASE WHEN CAST(o.order_ts AS DATE) >= DATE '2025-06-01' THEN 'cur' ELSE 'prev' END AS period,
         o.order_id, o.customer_id, l.rev
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND CAST(o.order_ts AS DATE) BETWEEN DATE '2025-05-02' AND DATE '2025-06-30'
),
k AS (
  SELECT COUNT(DISTINCT order_id) FILTER (WHERE period = 'cur') AS co,
         COUNT(DISTINCT order_id) FILTER (WHERE period = 'prev') AS po,
         COALESCE(SUM(rev) FILTER (WHERE period = 'cur'), 0) AS cr,
         COALESCE(SUM(rev) FILTER (WHERE period = 'prev'), 0) AS pr,
         COUNT(DISTINCT customer_id) FILTER (WHERE period = 'cur') AS cc,
         COUNT(DISTINCT customer_id) FILTER (WHERE period = 'prev') AS pc
  FROM j
)
SELECT 'MONTHLY' AS report_label, DATE '2025-06-01' AS start_date, DATE '2025-06-30' AS end_date,
       DATE '2025-05-02' AS prev_start_date, DATE '2025-05-31' AS prev_end_date,
       CAST(co AS BIGINT) AS current_orders, CAST(po AS BIGINT) AS previous_orders,
       CASE WHEN po > 0 THEN CAST(ROUND(CAST(co - po AS DECIMAL(38,6)) * 100 / po, 1) AS DOUBLE) ELSE 0.0 END AS orders_change_percent,
       CAST(ROUND(cr, 2) AS DECIMAL(38,2)) AS current_revenue, CAST(ROUND(pr, 2) AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN pr > 0 THEN CAST(ROUND((cr - pr) * 100 / pr, 1) AS DOUBLE) ELSE 0.0 END AS revenue_change_percent,
       CAST(cc AS BIGINT) AS current_customers, CAST(pc AS BIGINT) AS previous_customers,
       CASE WHEN pc > 0 THEN CAST(ROUND(CAST(cc - pc AS DECIMAL(38,6)) * 100 / pc, 1) AS DOUBLE) ELSE 0.0 END AS customers_change_percent
FROM k
