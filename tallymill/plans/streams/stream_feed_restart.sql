SELECT region, count(*) AS row_count, sum(sales) AS total_sales, sum(2 * sales) AS total_doubled
FROM {{accepted_feed_lines}}
GROUP BY region
