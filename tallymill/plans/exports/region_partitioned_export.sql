SELECT * REPLACE (nullif(region, '') AS region, sales::DOUBLE AS sales, profit::DOUBLE AS profit)
FROM sales_orders
