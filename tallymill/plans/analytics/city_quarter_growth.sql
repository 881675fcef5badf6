SELECT city,
       coalesce(sum(list_sum([q1.jan, q1.feb, q1.mar])), 0)::BIGINT AS q1_sales,
       coalesce(sum(list_sum([q2.apr, q2.may, q2.jun])), 0)::BIGINT AS q2_sales,
       (q2_sales - q1_sales)::DOUBLE * 100 / nullif(q1_sales, 0) AS growth_pct
FROM city_crosstab
WHERE city IS NOT NULL
GROUP BY city
