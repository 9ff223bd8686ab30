SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS times_bought_together
FROM kl a JOIN kl b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
