SELECT line_id, file_id, raw_line,
       CASE WHEN rtrim(raw_line, chr(13)) = '' THEN 'empty'
            WHEN rtrim(raw_line, chr(13)) = 'Order_Id,Customer,region,sales' THEN 'header'
            WHEN amount_text IS NULL THEN 'no_amount'
            WHEN sales IS NULL THEN 'bad_amount'
            ELSE 'not_positive' END AS reason
FROM {{parsed_feed_lines}}
WHERE coalesce(sales, 0) <= 0
