SELECT city, sales, quarter_month[:2] AS quarter, quarter_month[4:] AS month
FROM {{crosstab_unpivot}}
