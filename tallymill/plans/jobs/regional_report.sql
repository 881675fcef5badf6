SELECT region, count(*) AS order_count, sum(sales)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit,
       (2 * sum(margin) + sign(sum(margin)) * count(margin)) // nullif(2 * count(margin), 0) / 100
           AS avg_margin
FROM {{orders_with_margin}}
GROUP BY region
