SELECT order_id, customer, region, category, sales::DOUBLE AS sales, order_date
FROM sales_orders
WHERE profit IS NULL AND sales IS NOT NULL
