SELECT unnest(['csv', 'json', 'xlsx', 'parquet']) AS file_format, file_id,
       nullif(city, '') AS city, sales, nullif(region, '') AS region, active
FROM {{json_scan}}
