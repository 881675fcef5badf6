SELECT category, count(sales) AS count_sales
FROM city_orders
WHERE category IS NOT NULL
GROUP BY category
ORDER BY category
