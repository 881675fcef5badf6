SELECT * EXCLUDE (record_no) FROM {{sales_file_records}}
