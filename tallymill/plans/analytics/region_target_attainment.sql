SELECT region, total_sales, target,
       total_sales * 100 / nullif(target, 0) AS attainment_pct, total_sales >= target AS met
FROM (SELECT region, sum(sales)::DOUBLE AS total_sales FROM sales_orders GROUP BY region)
LEFT JOIN region_targets USING (region)
