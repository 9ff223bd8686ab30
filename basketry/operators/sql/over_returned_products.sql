, g AS (
  SELECT kl.product_id, p.product_name,
         SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS purchased,
         SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned
  FROM kl JOIN p USING (product_id)
  GROUP BY kl.product_id, p.product_name
)
SELECT product_id, product_name, CAST(purchased AS BIGINT) AS total_purchased,
       CAST(returned AS BIGINT) AS total_returned
FROM g WHERE returned > purchased
