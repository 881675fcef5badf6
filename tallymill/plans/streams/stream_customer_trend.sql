SELECT line_id, customer, sales,
       lag(sales) OVER (PARTITION BY customer ORDER BY line_id) AS prev_sales,
       ['DOWN', 'FLAT', 'UP'][2 + sign(sales - prev_sales)] AS trend
FROM {{accepted_feed_lines}}
QUALIFY prev_sales IS NOT NULL
