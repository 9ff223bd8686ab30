, g AS (
  SELECT p.category,
         SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned_items,
         SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS purchased_items
  FROM kl JOIN p USING (product_id)
  GROUP BY p.category
)
SELECT category, CAST(returned_items AS BIGINT) AS returned_items,
       CAST(purchased_items AS BIGINT) AS purchased_items,
       CAST(ROUND(CAST(returned_items AS DECIMAL(38,0)) / NULLIF(purchased_items, 0), 4) AS DOUBLE) AS return_rate
FROM g
