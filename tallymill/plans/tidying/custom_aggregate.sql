WITH placed AS (
    SELECT region, sales, count(sales) OVER (PARTITION BY region) AS n,
           row_number() OVER (PARTITION BY region ORDER BY sales NULLS LAST) AS place
    FROM city_orders
    WHERE region IS NOT NULL
),
kept AS (SELECT region, if(place > n // 10 AND place <= n - n // 10, sales, NULL) AS sales FROM placed)
SELECT region, sum(sales)::DOUBLE / count(sales) AS trimmed_mean_sales
FROM kept
GROUP BY region
ORDER BY region
