SELECT coalesce(order_id, '0') AS order_id, coalesce(city, '0') AS city,
       coalesce(region, '0') AS region, coalesce(category, '0') AS category,
       coalesce(sales, 0) AS sales, coalesce(units, 0) AS units, coalesce(profit, 0) AS profit,
       order_date
FROM {{shop_records_without_nan}}
