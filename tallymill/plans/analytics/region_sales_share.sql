WITH cents AS (
    SELECT region, (sum(sales) * 100)::HUGEINT AS own,
           (sum(sum(sales)) OVER () * 100)::HUGEINT AS company
    FROM sales_orders
    GROUP BY region
)
SELECT region, own / 100 AS total_sales_region_wise, company / 100 AS total_company_sales,
       (20000 * own + sign(own) * abs(company)) // nullif(2 * company, 0) / 100 AS sales_pct
FROM cents
ORDER BY sales_pct DESC NULLS LAST, region NULLS FIRST
