SELECT order_id, customer, o.region, sales::DOUBLE AS sales,
       total::DOUBLE / n AS region_avg,
       (sales::DECIMAL(38, 2) * n - total)::DOUBLE / n AS above_by
FROM sales_orders o
JOIN (SELECT region, sum(sales) AS total, count(sales) AS n FROM sales_orders GROUP BY region) r
  ON o.region IS NOT DISTINCT FROM r.region
WHERE sales::DECIMAL(38, 2) * n > total
