-- uses: staff_reporting_bridge, valued_lines, current_order_header
WITH sold AS (
    SELECT sales_staff_code, sum(revenue) AS revenue
    FROM valued_lines JOIN current_order_header USING (order_number)
    GROUP BY sales_staff_code
)
SELECT head.sales_staff_code, coalesce(sum(revenue) FILTER (distance = 0), 0) AS own_revenue,
       count(*) AS team_size, coalesce(sum(revenue), 0) AS team_revenue,
       coalesce(bool_or(member.sales_staff_code = head.manager_code), false) AS in_loop
FROM current_sales_staff head
JOIN staff_reporting_bridge member ON member.superior_code = head.sales_staff_code
LEFT JOIN sold ON sold.sales_staff_code = member.sales_staff_code
GROUP BY head.sales_staff_code
