, n AS (
  SELECT s.order_id, COUNT(ol.order_id) AS lines
  FROM (SELECT DISTINCT order_id FROM shop_orders) s LEFT JOIN order_lines ol USING (order_id)
  GROUP BY 1
)
SELECT CAST(lines AS BIGINT) AS lines_per_order, CAST(COUNT(*) AS BIGINT) AS orders FROM n GROUP BY 1
