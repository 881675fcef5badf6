SELECT * FROM {{sales_file_records}} WHERE record_no <= 5
