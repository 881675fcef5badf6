SELECT category, min(sales) AS min_sales, max(sales) AS max_sales,
       median(sales)::DOUBLE AS median_sales, stddev_samp(sales) AS std_sales,
       var_samp(sales) AS var_sales, count(DISTINCT sales) AS nunique_sales, count(*) AS size_sales
FROM city_orders
WHERE category IS NOT NULL
GROUP BY category
ORDER BY category
