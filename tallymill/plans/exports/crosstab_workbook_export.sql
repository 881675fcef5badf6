SELECT region, year(order_date)::INTEGER AS sales_year, city,
       'Q' || quarter(order_date) AS quarter, strftime(order_date, '%b') AS month,
       sum(sales)::BIGINT AS sales
FROM city_orders
WHERE region <> '' AND city <> '' AND order_date IS NOT NULL AND sales IS NOT NULL
GROUP BY ALL
