WITH days AS (
    SELECT snapshot_date, count(*) AS n, count(*) - count(order_id) AS null_order_ids,
           count(DISTINCT coalesce(region, '')) AS regions, count(*) = count(order_id) AS loaded
    FROM order_snapshots
    GROUP BY snapshot_date
)
SELECT snapshot_date::VARCHAR AS run_date, if(loaded, 'loaded', 'blocked') AS status,
       null_order_ids, if(loaded, n, 0) AS folder_rows, if(loaded, regions, 0) AS region_folders,
       if(snapshot_date = (SELECT max(snapshot_date) FROM days WHERE loaded), n, 0) AS table_rows
FROM days
