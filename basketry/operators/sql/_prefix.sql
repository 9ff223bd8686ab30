-- Shared views for the DuckDB statements in this folder, over the raw tables
-- accounts, products, shop_orders and order_lines.
-- o:  orders with the UNKNOWN-filled customer and the parsed order time
-- l:  lines with exact line revenue (decimal, scale 6)
-- kl: lines whose order exists (each line once)
-- p:  products with trimmed, title-cased names
WITH o AS (
  SELECT order_id,
         CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
         CASE
           WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(order_date, '\d{1,2}-\d{1,2}-\d{4}')
             THEN try_strptime(order_date, '%d-%m-%Y')
         END AS order_ts,
         status, region_code, order_date
  FROM shop_orders
),
l AS (
  SELECT *,
         CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_percent) AS DECIMAL(30,4)) * 0.01 AS rev
  FROM order_lines
),
kl AS (
  SELECT * FROM l WHERE order_id IN (SELECT order_id FROM shop_orders)
),
p AS (
  SELECT product_id,
         array_to_string(list_transform(
           regexp_extract_all(regexp_replace(product_name, '^\s+|\s+$', '', 'g'),
                              '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda x: CASE WHEN regexp_full_match(x, '[\p{Lu}\p{Ll}\p{Lt}]+')
                     THEN (CASE WHEN x[1] = 'ß' THEN 'Ss' ELSE upper(x[1]) END) || lower(x[2:])
                     ELSE x END), '') AS product_name,
         product_name AS product_name_raw,
         category, subcategory, cost_price
  FROM products
)
