SELECT * REPLACE (if(isnan(discount), NULL, discount) AS discount,
                  if(isnan(profit), NULL, profit) AS profit)
FROM city_orders
