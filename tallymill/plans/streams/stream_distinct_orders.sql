SELECT DISTINCT order_id, customer, region, sales FROM {{accepted_feed_lines}}
