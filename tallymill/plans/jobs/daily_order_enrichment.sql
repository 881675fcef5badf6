SELECT * EXCLUDE (margin) REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit),
       margin / 100 AS margin_pct, '2024-01-01' AS run_date
FROM {{orders_with_margin}}
