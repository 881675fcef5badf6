SELECT * EXCLUDE (snapshot_date) REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit),
       min(snapshot_date) OVER (PARTITION BY order_id) AS first_seen, snapshot_date AS last_seen
FROM order_snapshots o
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY snapshot_date DESC, o.sales DESC NULLS LAST, o.profit DESC NULLS LAST,
             order_date DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST,
             category DESC NULLS LAST
)
