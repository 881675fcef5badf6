SELECT *, row_number() OVER in_time AS order_no,
       lag(sales) OVER in_time AS prev_sales,
       lead(sales) OVER in_time AS next_sales,
       lead(order_date) OVER in_time AS next_order_date,
       CASE WHEN sales > prev_sales THEN 'UP'
            WHEN sales < prev_sales THEN 'DOWN'
            WHEN prev_sales IS NOT NULL THEN 'FLAT' END AS trend
FROM sales_orders
WINDOW in_time AS (PARTITION BY customer ORDER BY order_date NULLS FIRST, order_id)
