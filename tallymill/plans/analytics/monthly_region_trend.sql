WITH months AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month_start, sum(sales) AS total
    FROM sales_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(total) OVER (PARTITION BY month_start) AS month_total,
           lag(total) OVER (PARTITION BY region ORDER BY month_start) AS previous
    FROM months
)
SELECT region, month_start, total::DOUBLE AS total_sales,
       total::DOUBLE * 100 / nullif(month_total::DOUBLE, 0) AS month_share_pct,
       previous::DOUBLE AS prev_sales,
       CASE WHEN total > previous THEN 'UP'
            WHEN total < previous THEN 'DOWN'
            WHEN previous IS NOT NULL THEN 'FLAT' END AS trend
FROM compared
