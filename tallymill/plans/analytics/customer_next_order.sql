SELECT order_id, customer, order_date, sales::DOUBLE AS sales, order_no, next_order_date,
       next_sales::DOUBLE AS next_sales
FROM {{orders_in_sequence}}
