SELECT DISTINCT * FROM {{shop_records_without_nan}}
