SELECT * REPLACE (if(discount BETWEEN 0 AND 1, discount, NULL) AS discount,
                  if(sales = 0, NULL, profit) AS profit)
FROM {{shop_records_without_nan}}
