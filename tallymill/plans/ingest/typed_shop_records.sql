-- The typed records of the relation files, with the further null tokens of the relation markers.
WITH tokenized AS (
    SELECT *, {{default_null_tokens}} || (SELECT * FROM markers) AS tokens FROM {{csv_fields}}
),
marked AS (
    SELECT file_id, record_no, [if(list_contains(tokens, f), NULL, f) FOR f IN fields] AS texts
    FROM tokenized
),
forms AS (
    SELECT *, [TRY_CAST(regexp_extract(t, '^[+-]?\d+$') AS BIGINT) FOR t IN texts] AS wholes,
           [TRY_CAST(regexp_extract(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR t IN texts] AS numbers
    FROM marked
)
SELECT file_id, record_no, texts[1] AS order_id, texts[2] AS city, texts[3] AS region,
       texts[4] AS category, wholes[5] AS sales, wholes[6] AS units,
       if(isfinite(numbers[7]), numbers[7], NULL) AS discount,
       if(isfinite(numbers[8]), numbers[8], NULL) AS profit,
       TRY_CAST(regexp_extract(texts[9], '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date
FROM forms
