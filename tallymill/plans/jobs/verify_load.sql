WITH counts AS (
    SELECT snapshot_date, coalesce(region, '') AS label, count(*) AS n,
           count(*) - count(order_id) AS null_ids
    FROM order_snapshots
    GROUP BY ALL
),
loaded AS (
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM counts)) AS snapshot_date,
           label, n, null_ids
    FROM counts c
    WHERE c.snapshot_date = (SELECT min(snapshot_date) FROM counts)
)
SELECT snapshot_date, nullif(label, '') AS region,
       coalesce(counts.n, 0) AS source_rows, coalesce(loaded.n, 0) AS loaded_rows,
       coalesce(counts.null_ids, 0) AS source_null_ids,
       coalesce(loaded.null_ids, 0) AS loaded_null_ids,
       source_rows = loaded_rows AND source_null_ids = loaded_null_ids AS ok
FROM counts
FULL JOIN loaded USING (snapshot_date, label)
