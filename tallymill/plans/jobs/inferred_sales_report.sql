WITH files AS (SELECT file_id, file_text AS text, 0 AS skip_rows FROM sales_csv_files),
present AS (
    SELECT [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS fields
    FROM (SELECT fields, {{default_null_tokens}} AS tokens FROM {{csv_fields}})
),
cells AS (
    SELECT unnest(['sales', 'profit']) AS value_col, coalesce(fields[3], '0') AS region,
           unnest([fields[5], fields[8]]) AS cell
    FROM present
),
types AS (
    SELECT value_col,
           CASE count(cell)
               WHEN 0 THEN 'double'
               WHEN count(TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
               WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                   THEN 'double'
           END AS value_type
    FROM cells GROUP BY value_col
)
SELECT value_col, region, value_type, sum(coalesce(TRY_CAST(cell AS DOUBLE), 0)) AS total
FROM cells JOIN types USING (value_col)
WHERE value_type IS NOT NULL
GROUP BY ALL
