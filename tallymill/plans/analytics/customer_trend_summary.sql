WITH runs AS (
    SELECT customer, trend,
           order_no - row_number() OVER (PARTITION BY customer, trend ORDER BY order_no) AS run
    FROM {{orders_in_sequence}}
),
lengths AS (SELECT customer, trend, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT customer, sum(n)::BIGINT AS order_count,
       sum(if(trend = 'UP', n, 0))::BIGINT AS up_count,
       sum(if(trend = 'DOWN', n, 0))::BIGINT AS down_count,
       sum(if(trend = 'FLAT', n, 0))::BIGINT AS flat_count,
       max(if(trend = 'UP', n, 0)) AS longest_up_run
FROM lengths
GROUP BY customer
