SELECT *, order_id + city + region + category + sales + units + discount + profit + order_date
              AS total_nulls
FROM (SELECT count(*) - count(COLUMNS(*)) FROM {{shop_records_without_nan}})
