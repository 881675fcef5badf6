WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM order_snapshots)
),
contents AS (
    SELECT snapshot_date, order_id,
           list_sort(list(DISTINCT json_array(
               customer, region, category, sales::VARCHAR, profit::VARCHAR, order_date)::VARCHAR))
               AS content
    FROM order_snapshots
    WHERE order_id IS NOT NULL
    GROUP BY snapshot_date, order_id
),
earlier AS (
    SELECT next_date AS snapshot_date, order_id, content FROM contents JOIN days USING (snapshot_date)
)
SELECT snapshot_date, order_id,
       CASE WHEN earlier.content IS NULL THEN 'added'
            WHEN contents.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM contents
FULL JOIN earlier USING (snapshot_date, order_id)
WHERE snapshot_date > (SELECT min(snapshot_date) FROM days)
  AND contents.content IS DISTINCT FROM earlier.content
