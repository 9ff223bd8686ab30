, a AS (
  SELECT customer_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month
  FROM accounts WHERE registration_date IS NOT NULL
),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM a GROUP BY 1),
j AS (
  SELECT a.cohort_month, a.customer_id,
         12 * (year(o.order_ts) - year(a.registration_date)) + (month(o.order_ts) - month(a.registration_date)) AS k
  FROM a JOIN o ON o.customer_id = a.customer_id
  WHERE o.order_ts IS NOT NULL AND o.customer_id <> 'UNKNOWN'
),
c AS (
  SELECT cohort_month,
         COUNT(DISTINCT CASE WHEN k = 0 THEN customer_id END) AS m0,
         COUNT(DISTINCT CASE WHEN k = 1 THEN customer_id END) AS m1,
         COUNT(DISTINCT CASE WHEN k = 2 THEN customer_id END) AS m2,
         COUNT(DISTINCT CASE WHEN k = 3 THEN customer_id END) AS m3
  FROM j GROUP BY 1
)
SELECT s.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(m0, 0) AS BIGINT) AS month_0_active, CAST(COALESCE(m1, 0) AS BIGINT) AS month_1_active,
       CAST(COALESCE(m2, 0) AS BIGINT) AS month_2_active, CAST(COALESCE(m3, 0) AS BIGINT) AS month_3_active
FROM s LEFT JOIN c USING (cohort_month)
