SELECT region, avg(profit) AS mean_profit
FROM {{shop_records_without_nan}}
WHERE region IS NOT NULL
GROUP BY region
ORDER BY region
