SELECT coalesce(region, '0') AS region, avg(coalesce(profit, 0)) AS mean_profit
FROM {{sales_file_records}}
GROUP BY 1
ORDER BY 1
