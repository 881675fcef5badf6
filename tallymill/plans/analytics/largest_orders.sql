SELECT * REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit),
       row_number() OVER (ORDER BY o.sales DESC NULLS LAST, order_id) AS place
FROM sales_orders o
QUALIFY place <= 100
