SELECT region, order_date, 'success' AS status,
       row_number() OVER (PARTITION BY region, order_date ORDER BY city) AS record_no,
       city, coalesce(sum(sales), 0)::BIGINT AS sales
FROM city_orders
WHERE region IS NOT NULL AND order_date IS NOT NULL AND city IS NOT NULL
GROUP BY region, order_date, city
