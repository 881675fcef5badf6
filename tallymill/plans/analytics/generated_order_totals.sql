WITH numbers AS (SELECT row_number() OVER () AS i FROM sales_orders),
targets (turn, region, target) AS (
    VALUES (0, 'North', 50000), (1, 'South', 70000), (2, 'East', 40000), (3, 'West', 60000)
)
SELECT region, 'customer_' || turn AS customer, count(*) AS order_count,
       sum(100 * i)::DOUBLE AS total_sales, target::DOUBLE AS target
FROM numbers
JOIN targets ON turn = i % 4
GROUP BY ALL
