SELECT city, sales FROM {{sales_file_records}}
