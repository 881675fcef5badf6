SELECT order_id, customer, sales::DOUBLE AS order_value,
       (sales::DECIMAL(38, 2) - profit)::DOUBLE AS cost
FROM sales_orders
WHERE region = 'Brelvale' AND sales > 1000
