SELECT order_id, order_date, order_ts,
       CASE WHEN order_ts IS NULL THEN NULL
            WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN 'ymd_hms'
            ELSE 'dmy' END AS parsed_format
FROM o
