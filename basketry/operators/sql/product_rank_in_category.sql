, g AS (
  SELECT p.category, p.product_name, SUM(kl.rev) AS revenue
  FROM kl JOIN p USING (product_id)
  WHERE kl.quantity > 0
  GROUP BY 1, 2
)
SELECT category, product_name, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_in_category
FROM g
