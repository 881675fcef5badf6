SELECT order_id, customer, region, sales, 2 * sales AS sales_doubled FROM {{accepted_feed_lines}}
