WITH counts (table_name, row_count, null_keys) AS (
    SELECT 'sales_orders', count(*), count(*) - count(order_id) FROM sales_orders
    UNION ALL
    SELECT 'order_snapshots', count(*), count(*) - count(order_id) FROM order_snapshots
    UNION ALL
    SELECT 'city_orders', count(*), count(*) - count(order_id) FROM city_orders
)
SELECT *, null_keys = 0 AS passed, if(null_keys = 0, row_count, 0) AS rows_written
FROM counts
