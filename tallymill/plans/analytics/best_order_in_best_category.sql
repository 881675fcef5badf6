SELECT * EXCLUDE (margin) REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit),
       margin / 100 AS profit_margin,
       rank() OVER (ORDER BY margin DESC NULLS LAST) AS profit_margin_rank
FROM {{orders_with_margin}}
WHERE category = (
    SELECT category
    FROM {{category_margins}}
    ORDER BY profit_margin DESC NULLS LAST, category NULLS FIRST
    LIMIT 1
)
QUALIFY profit_margin_rank = 1
