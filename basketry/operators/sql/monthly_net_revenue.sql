, lines AS (
  SELECT DISTINCT ON (item_id) order_id, quantity,
         COALESCE(CAST(abs(quantity) AS DECIMAL(10,0)) * unit_price * (100 - discount_percent) * 0.01, 0) AS value
  FROM order_lines
),
orders AS (
  SELECT DISTINCT ON (order_id) order_id, strftime(order_ts, '%Y-%m') AS order_month,
         COALESCE(upper(status), '') AS status
  FROM o
),
sums AS (
  SELECT order_month,
         SUM(CASE WHEN quantity > 0 THEN value ELSE 0 END) AS gross,
         SUM(CASE WHEN quantity > 0 AND status = 'CANCELLED' THEN value ELSE 0 END) AS cancelled,
         SUM(CASE WHEN quantity > 0 AND status = 'RETURNED' THEN value ELSE 0 END) AS returned_orders,
         SUM(CASE WHEN quantity < 0 AND status NOT IN ('CANCELLED', 'RETURNED') THEN value ELSE 0 END) AS returned_lines
  FROM lines JOIN orders USING (order_id)
  GROUP BY order_month
)
SELECT order_month, round(gross, 2) AS gross_revenue, round(cancelled, 2) AS cancelled_revenue,
       round(returned_orders, 2) AS returned_order_revenue, round(returned_lines, 2) AS returned_line_value,
       round(gross - cancelled - returned_orders - returned_lines, 2) AS net_revenue
FROM sums
