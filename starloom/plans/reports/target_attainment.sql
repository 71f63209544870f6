-- uses: dated_lines
WITH targets AS (
    SELECT sales_staff_code, sales_year, sum(target_amount) AS wanted FROM sales_target GROUP BY ALL
), sales AS (
    SELECT sales_staff_code, year(order_day)::INT AS sales_year, sum(revenue) AS sold FROM dated_lines GROUP BY ALL
)
SELECT sales_staff_code, sales_year, coalesce(wanted, 0) AS target, coalesce(sold, 0) AS revenue,
       CASE WHEN wanted > 0 THEN coalesce(sold, 0)::DOUBLE / wanted::DOUBLE END AS attainment
FROM targets FULL JOIN sales USING (sales_staff_code, sales_year)
WHERE sales_staff_code IS NOT NULL AND sales_year IS NOT NULL
