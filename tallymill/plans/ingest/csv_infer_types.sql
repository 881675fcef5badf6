WITH files AS {{decoded_branch_exports}},
headers AS (
    SELECT file_id, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM (
        SELECT file_id,
               string_split(nullif(regexp_split_to_array(ltrim(text, chr(65279)), '\r?\n')
                                   [skip_rows + 1], ''), ',') AS names
        FROM files
    )
),
cells AS (
    SELECT file_id, column_name, record_no,
           if(list_contains({{default_null_tokens}}, fields[place]), NULL, fields[place]) AS cell
    FROM headers
    LEFT JOIN {{csv_fields}} USING (file_id)
)
SELECT file_id, column_name,
       CASE count(cell)
           WHEN 0 THEN 'empty'
           WHEN count(TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
           WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(record_no) - count(cell) AS missing_count
FROM cells
GROUP BY file_id, column_name
