WITH RECURSIVE members (region, tier, sales) AS (
    SELECT region, 1, sales::DECIMAL(38, 2) FROM sales_orders WHERE sales IS NOT NULL
    UNION ALL
    SELECT region, tier + 1, sales
    FROM members
    QUALIFY sales * count(*) OVER (PARTITION BY region) > sum(sales) OVER (PARTITION BY region)
)
SELECT region, tier, count(*) AS order_count, min(sales)::DOUBLE AS min_sales,
       sum(sales)::DOUBLE / count(*) AS tier_avg
FROM members
GROUP BY region, tier
