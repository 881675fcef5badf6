SELECT city, coalesce(sum(sales), 0)::BIGINT AS sum_sales
FROM city_orders
WHERE city IS NOT NULL
GROUP BY city
ORDER BY city
