, g AS (
  SELECT p.category, SUM(kl.rev) AS revenue, SUM(kl.quantity * p.cost_price) AS cost
  FROM kl JOIN p USING (product_id)
  WHERE kl.quantity > 0 AND kl.unit_price IS NOT NULL AND kl.discount_percent IS NOT NULL AND p.cost_price IS NOT NULL
  GROUP BY 1
)
SELECT category, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue, CAST(ROUND(cost, 2) AS DECIMAL(38,2)) AS cost,
       CAST(ROUND(revenue - cost, 2) AS DECIMAL(38,2)) AS gross_margin,
       CAST(ROUND((revenue - cost) * 100 / NULLIF(revenue, 0), 2) AS DOUBLE) AS margin_percent
FROM g
