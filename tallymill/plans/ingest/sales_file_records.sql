WITH files AS (SELECT file_id, file_text AS text, 0 AS skip_rows FROM sales_csv_files),
markers AS (SELECT []::VARCHAR[])
SELECT * FROM {{typed_shop_records}}
