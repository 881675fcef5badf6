SELECT region, customer, sales::DOUBLE AS sales,
       dense_rank() OVER (PARTITION BY region ORDER BY o.sales DESC NULLS LAST) AS region_rank
FROM sales_orders o
QUALIFY region_rank = 1
