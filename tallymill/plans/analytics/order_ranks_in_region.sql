SELECT order_id, region, sales::DOUBLE AS sales,
       rank() OVER by_sales AS sales_rank,
       dense_rank() OVER by_sales AS sales_dense_rank,
       row_number() OVER (PARTITION BY region ORDER BY o.sales DESC NULLS LAST, order_id) AS row_no
FROM sales_orders o
WINDOW by_sales AS (PARTITION BY region ORDER BY o.sales DESC NULLS LAST)
