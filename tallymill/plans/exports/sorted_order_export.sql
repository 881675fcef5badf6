SELECT order_id, region, sales::DOUBLE AS sales,
       row_number() OVER (ORDER BY region NULLS FIRST, o.sales DESC NULLS LAST, order_id) AS place
FROM sales_orders o
