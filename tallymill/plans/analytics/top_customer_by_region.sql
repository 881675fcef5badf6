SELECT customer, region, sum(sales)::DOUBLE AS customerwise_region_wise_total_sales
FROM sales_orders
GROUP BY customer, region
QUALIFY sum(sales) IS NOT DISTINCT FROM max(sum(sales)) OVER (PARTITION BY region)
