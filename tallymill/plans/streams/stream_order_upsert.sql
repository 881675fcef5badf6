SELECT order_id, customer, region, sales, line_id,
       count(*) OVER (PARTITION BY order_id) AS versions
FROM {{accepted_feed_lines}}
WHERE order_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
