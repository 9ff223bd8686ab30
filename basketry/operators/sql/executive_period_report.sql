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
),
g AS (
  SELECT p.product_name, SUM(l.quantity) AS total_qty
  FROM o JOIN l USING (order_id) JOIN p USING (product_id)
  WHERE l.quantity > 0 AND CAST(o.order_ts AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  GROUP BY 1
),
t AS (
  SELECT ROW_NUMBER() OVER (ORDER BY total_qty DESC, product_name) AS rank, product_name, total_qty
  FROM g ORDER BY total_qty DESC, product_name LIMIT 3
)
SELECT 'kpi' AS kind, CAST(NULL AS INTEGER) AS rank, 'total_orders' AS label, CAST(co AS DOUBLE) AS current_value,
       CAST(po AS DOUBLE) AS previous_value,
       CASE WHEN po > 0 THEN CAST(ROUND(CAST(co - po AS DECIMAL(38,6)) * 100 / po, 1) AS DOUBLE) ELSE 0.0 END AS change_percent,
       'MONTHLY' AS report_label FROM k
UNION ALL
SELECT 'kpi', NULL, 'total_revenue', CAST(ROUND(cr, 2) AS DOUBLE), CAST(ROUND(pr, 2) AS DOUBLE),
       CASE WHEN pr > 0 THEN CAST(ROUND((cr - pr) * 100 / pr, 1) AS DOUBLE) ELSE 0.0 END, 'MONTHLY' FROM k
UNION ALL
SELECT 'kpi', NULL, 'unique_customers', CAST(cc AS DOUBLE), CAST(pc AS DOUBLE),
       CASE WHEN pc > 0 THEN CAST(ROUND(CAST(cc - pc AS DECIMAL(38,6)) * 100 / pc, 1) AS DOUBLE) ELSE 0.0 END, 'MONTHLY' FROM k
UNION ALL
SELECT 'top_product', CAST(rank AS INTEGER), product_name, CAST(total_qty AS DOUBLE), NULL, NULL, 'MONTHLY' FROM t
