, g AS (
  SELECT p.category, SUM(kl.quantity * kl.unit_price) AS list_revenue,
         SUM(CAST(kl.quantity * kl.unit_price * kl.discount_percent AS DECIMAL(30,4)) * 0.01) AS discount_amount,
         COUNT(*) FILTER (WHERE kl.discount_percent <> 0) AS discounted_lines
  FROM kl JOIN p USING (product_id)
  WHERE kl.quantity > 0 AND kl.unit_price IS NOT NULL AND kl.discount_percent IS NOT NULL
  GROUP BY 1
)
SELECT category, CAST(ROUND(list_revenue, 2) AS DECIMAL(38,2)) AS list_revenue,
       CAST(ROUND(discount_amount, 2) AS DECIMAL(38,2)) AS discount_amount,
       CAST(ROUND(list_revenue - discount_amount, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(discounted_lines AS BIGINT) AS discounted_lines
FROM g
