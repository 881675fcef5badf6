SELECT order_id, region, sales::DOUBLE AS sales, target
FROM sales_orders
LEFT JOIN region_targets USING (region)
