-- uses: current_order_header
WITH stored AS (
    SELECT * FROM order_header WHERE extracted_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) = 1
)
SELECT c.*,
       CASE WHEN s.order_number IS NULL THEN 'inserted'
            WHEN s.extracted_at = c.extracted_at THEN 'untouched'
            WHEN (s.retailer_name, s.retailer_site_code, s.retailer_contact_code, s.sales_staff_code,
                  s.sales_branch_code, s.order_date, s.order_method_code) IS DISTINCT FROM
                 (c.retailer_name, c.retailer_site_code, c.retailer_contact_code, c.sales_staff_code,
                  c.sales_branch_code, c.order_date, c.order_method_code) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM current_order_header c LEFT JOIN stored s ON s.order_number = c.order_number
