WITH labels AS (
    SELECT unnest(['region', 'customer', 'category']) AS partition_column,
           unnest([region, customer, category]) AS label
    FROM sales_orders
),
sizes AS (SELECT partition_column, coalesce(label, ''), count(*) AS n FROM labels GROUP BY ALL)
SELECT partition_column, count(*) AS partition_count, min(n) AS min_rows, max(n) AS max_rows,
       max(n) / sum(n) AS largest_share
FROM sizes
GROUP BY partition_column
