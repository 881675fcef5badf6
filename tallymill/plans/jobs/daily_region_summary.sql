SELECT region, count(*) AS order_count, sum(sales)::DOUBLE AS total_sales
FROM sales_orders
GROUP BY region
