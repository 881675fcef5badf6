WITH files AS {{decoded_branch_exports}}
SELECT file_id, record_no, texts[1] AS order_id, texts[2] AS city, texts[3] AS region,
       texts[4] AS category, texts[5] AS sales, texts[6] AS units, texts[7] AS discount,
       texts[8] AS profit, texts[9] AS order_date
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS texts FROM {{csv_fields}})
