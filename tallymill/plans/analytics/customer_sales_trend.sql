SELECT order_id, customer, region, sales::DOUBLE AS sales, prev_sales::DOUBLE AS prev_sales, trend
FROM {{orders_in_sequence}}
WHERE trend IS NOT NULL
