-- The margin is in hundredths of a percent. Whole-number division rounds it exactly.
SELECT * EXCLUDE (sold, earned),
       (20000 * earned + sign(earned) * abs(sold)) // nullif(2 * sold, 0) AS margin
FROM (
    SELECT *, (sales::DECIMAL(38, 2) * 100)::HUGEINT AS sold,
           (profit::DECIMAL(38, 2) * 100)::HUGEINT AS earned
    FROM sales_orders
)
