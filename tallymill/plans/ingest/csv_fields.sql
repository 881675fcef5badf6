-- The unquoted fields of each record of the relation files (file_id, text, skip_rows).
SELECT file_id, record_no,
       [if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1) AS record_no, unnest(lines) AS line
    FROM (
        SELECT file_id,
               [line FOR line IN regexp_split_to_array(text, '\r?\n')[skip_rows + 2:] IF line <> '']
                   AS lines
        FROM files
    )
)
