SELECT * REPLACE (if(isfinite(discount), discount, NULL) AS discount,
                  if(isfinite(profit), profit, NULL) AS profit)
FROM city_orders
