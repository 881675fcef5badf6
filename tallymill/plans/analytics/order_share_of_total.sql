SELECT order_id, region, sales::DOUBLE AS sales,
       (sum(o.sales) OVER in_region)::DOUBLE / count(o.sales) OVER in_region AS region_avg,
       (sum(o.sales) OVER ())::DOUBLE AS total_company_sales,
       o.sales::DOUBLE * 100 / nullif(total_company_sales, 0) AS sales_pct
FROM sales_orders o
WINDOW in_region AS (PARTITION BY region)
