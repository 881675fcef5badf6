SELECT customer, region, count(*) AS order_count,
       sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit
FROM sales_orders
GROUP BY customer, region
