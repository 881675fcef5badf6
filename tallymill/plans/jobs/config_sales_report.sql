SELECT coalesce(region, '0') AS region, sum(coalesce(sales, 0))::BIGINT AS sum_sales
FROM {{sales_file_records}}
GROUP BY 1
ORDER BY 1
