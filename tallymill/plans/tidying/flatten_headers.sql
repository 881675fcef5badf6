SELECT city, q1.jan AS q1_jan, q1.feb AS q1_feb, q1.mar AS q1_mar,
       q2.apr AS q2_apr, q2.may AS q2_may, q2.jun AS q2_jun
FROM city_crosstab
