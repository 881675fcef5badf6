WITH files AS (SELECT file_id, file_text AS text, 0 AS skip_rows FROM sales_csv_files),
-- The report keeps dates as text, so only absent dates and null tokens are missing.
dates AS (
    SELECT count(*) FROM {{csv_fields}} WHERE NOT list_contains({{default_null_tokens}}, fields[9])
),
counts AS (
    SELECT count(*) AS records, count(DISTINCT coalesce(region, '0')) AS regions,
           count(order_id) + count(city) + count(region) + count(category) + count(sales)
               + count(units) + count(discount) + count(profit) + (FROM dates) AS present
    FROM {{sales_file_records}}
)
SELECT unnest(['read', 'clean', 'transform']) AS stage,
       unnest([records, records, regions]) AS row_count,
       unnest([9, 8, 2])::BIGINT AS column_count,
       unnest([9 * records - present, 0, 0]) AS null_cells
FROM counts
