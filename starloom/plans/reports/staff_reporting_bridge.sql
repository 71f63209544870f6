-- uses: current_sales_staff
WITH RECURSIVE chains(sales_staff_code, superior_code, met) AS (
    SELECT sales_staff_code, sales_staff_code, [sales_staff_code] FROM current_sales_staff
    UNION ALL
    SELECT c.sales_staff_code, manager.sales_staff_code, list_append(c.met, manager.sales_staff_code)
    FROM chains c
    JOIN current_sales_staff superior ON superior.sales_staff_code = c.superior_code
    JOIN current_sales_staff manager ON manager.sales_staff_code = superior.manager_code
    WHERE NOT list_contains(c.met, manager.sales_staff_code)
)
SELECT sales_staff_code, superior_code, (len(met) - 1)::INT AS distance FROM chains
