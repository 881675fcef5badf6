SELECT date_trunc('hour', written_at) AS hour_start, region, count(*) AS order_count,
       sum(sales) AS total_sales
FROM {{accepted_feed_lines}}
GROUP BY ALL
