WITH split AS (
    SELECT *, [nullif(if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(rtrim(raw_line, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM order_feed
),
numbered AS (
    SELECT *, TRY_CAST(regexp_extract(fields[4], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
                  AS amount
    FROM split
)
SELECT line_id, file_id, written_at, raw_line,
       TRY_CAST(regexp_extract(fields[1], '^[+-]?\d+$') AS INTEGER) AS order_id,
       fields[2] AS customer, fields[3] AS region, fields[4] AS amount_text,
       if(isfinite(amount), amount, NULL) AS sales
FROM numbered
