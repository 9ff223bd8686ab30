, u AS (
  SELECT product_id,
         SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS purchased,
         SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned,
         SUM(CASE WHEN quantity > 0 THEN rev END) AS revenue
  FROM kl GROUP BY 1
)
SELECT p.product_id, p.product_name, p.category,
       CAST(COALESCE(u.purchased, 0) AS BIGINT) AS units_purchased,
       CAST(COALESCE(u.returned, 0) AS BIGINT) AS units_returned,
       CAST(ROUND(COALESCE(u.revenue, 0), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(CAST(COALESCE(u.returned, 0) AS DECIMAL(38,0)) / NULLIF(COALESCE(u.purchased, 0), 0), 4) AS DOUBLE) AS return_rate
FROM p LEFT JOIN u USING (product_id)
