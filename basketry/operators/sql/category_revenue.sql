SELECT p.category, CAST(ROUND(SUM(kl.rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM kl JOIN p USING (product_id)
WHERE kl.quantity > 0
GROUP BY p.category
