SELECT order_id, nullif(customer, '') AS customer, nullif(region, '') AS region,
       nullif(category, '') AS category, sales::DOUBLE AS sales, profit::DOUBLE AS profit,
       order_date
FROM sales_orders
