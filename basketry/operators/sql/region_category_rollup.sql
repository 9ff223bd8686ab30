, j AS (
  SELECT o.region_code, p.category, l.rev
  FROM o JOIN l USING (order_id) JOIN p USING (product_id)
  WHERE l.quantity > 0
)
SELECT 'detail' AS level, region_code, category, CAST(ROUND(SUM(rev), 2) AS DECIMAL(38,2)) AS revenue FROM j GROUP BY 2, 3
UNION ALL
SELECT 'region', region_code, NULL, CAST(ROUND(SUM(rev), 2) AS DECIMAL(38,2)) FROM j GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, CAST(ROUND(SUM(rev), 2) AS DECIMAL(38,2)) FROM j
