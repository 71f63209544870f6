-- uses: current_order_header, current_retailer_contact, current_sales_staff
SELECT *, CASE WHEN derived_value IS NULL THEN 'underivable' ELSE 'differs' END AS problem
FROM (
    SELECT order_number, 'retailer_site_code' AS column_name, o.retailer_site_code AS order_value,
           c.retailer_site_code AS derived_value
    FROM current_order_header o LEFT JOIN current_retailer_contact c USING (retailer_contact_code)
    UNION ALL
    SELECT order_number, 'sales_branch_code', o.sales_branch_code, s.sales_branch_code
    FROM current_order_header o LEFT JOIN current_sales_staff s USING (sales_staff_code)
)
WHERE order_value IS NOT NULL AND order_value IS DISTINCT FROM derived_value
