SELECT c.customer_type, p.category, COUNT(DISTINCT o.order_id) AS orders, SUM(kl.quantity) AS units
FROM kl JOIN o USING (order_id) JOIN accounts c USING (customer_id) JOIN p USING (product_id)
WHERE kl.quantity > 0 AND o.order_ts >= TIMESTAMP '2025-01-01'
GROUP BY c.customer_type, p.category
