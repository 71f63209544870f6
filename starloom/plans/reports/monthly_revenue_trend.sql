-- uses: dated_lines
WITH months AS (
    SELECT order_method_code, date_trunc('month', order_day)::DATE AS order_month, sum(revenue) AS revenue
    FROM dated_lines
    GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.order_method_code, year(m.order_month)
                            ORDER BY m.order_month) AS year_to_date,
       earlier.revenue AS year_before
FROM months m
LEFT JOIN months earlier ON earlier.order_method_code IS NOT DISTINCT FROM m.order_method_code
                        AND earlier.order_month + INTERVAL 1 YEAR = m.order_month
