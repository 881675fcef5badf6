SELECT 'sales_orders' AS source_table, order_id::VARCHAR AS order_id, customer, NULL AS city,
       region, category, sales::DOUBLE AS sales, NULL AS units, NULL AS discount,
       profit::DOUBLE AS profit, order_date
FROM sales_orders
UNION ALL
SELECT 'city_orders', order_id, NULL, city, region, category, sales::DOUBLE, units, discount,
       profit, order_date
FROM {{shop_records_without_nan}}
