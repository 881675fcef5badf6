WITH described AS (
    SELECT 'sales_orders' AS table_name, row_number() OVER () AS column_no, column_name,
           column_type, (SELECT count(*) FROM sales_orders) AS row_count
    FROM (DESCRIBE sales_orders)
    UNION ALL
    SELECT 'city_orders', row_number() OVER (), column_name,
           column_type, (SELECT count(*) FROM city_orders)
    FROM (DESCRIBE city_orders)
)
SELECT table_name, column_no::INTEGER AS column_no, column_name,
       replace(lower(column_type), 'varchar', 'string') AS data_type, row_count,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count
FROM described
