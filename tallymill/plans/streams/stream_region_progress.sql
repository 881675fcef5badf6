SELECT region, row_count AS order_count, total_sales, target,
       total_sales * 100 / nullif(target, 0) AS attainment_pct
FROM {{stream_feed_restart}}
LEFT JOIN region_targets USING (region)
