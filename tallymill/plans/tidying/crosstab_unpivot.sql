SELECT city,
       unnest(['q1_jan', 'q1_feb', 'q1_mar', 'q2_apr', 'q2_may', 'q2_jun']) AS quarter_month,
       unnest([q1.jan, q1.feb, q1.mar, q2.apr, q2.may, q2.jun]) AS sales
FROM city_crosstab
