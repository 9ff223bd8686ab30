, pairs AS (
  SELECT a.product_id AS pa, b.product_id AS pb
  FROM kl a JOIN kl b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 20
),
edges AS (SELECT pa AS src, pb AS dst FROM pairs UNION SELECT pb, pa FROM pairs),
nodes AS (SELECT DISTINCT src AS node FROM edges),
reach AS (
  WITH RECURSIVE r(node, comp) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.dst, r.comp FROM r JOIN edges e ON e.src = r.node
  )
  SELECT node, MIN(comp) AS group_id FROM r GROUP BY node
)
SELECT node AS product_id, group_id, CAST(COUNT(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size
FROM reach
