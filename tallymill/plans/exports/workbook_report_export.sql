SELECT region, unnest(['Sales', 'Backup']) AS sheet, row_no, city, sales
FROM (
    SELECT region, city, coalesce(sum(sales), 0)::BIGINT AS sales,
           1 + row_number() OVER (PARTITION BY region ORDER BY city) AS row_no
    FROM city_orders
    WHERE region <> '' AND city <> ''
    GROUP BY region, city
)
