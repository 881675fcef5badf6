SELECT snapshot_date::VARCHAR AS run_date, region, count(*) AS order_count,
       sum(sales)::DOUBLE AS total_sales
FROM order_snapshots
GROUP BY ALL
