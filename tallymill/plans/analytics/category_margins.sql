WITH cents AS (
    SELECT category, (sum(sales) * 100)::HUGEINT AS sold, (sum(profit) * 100)::HUGEINT AS earned
    FROM sales_orders
    GROUP BY category
)
SELECT category, sold / 100 AS total_sales, earned / 100 AS total_profit,
       (20000 * earned + sign(earned) * abs(sold)) // nullif(2 * sold, 0) / 100 AS profit_margin
FROM cents
