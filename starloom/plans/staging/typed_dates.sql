-- uses: current_order_header, current_returned_item, current_product, current_sales_staff
WITH texts AS (
    SELECT 'order_header' AS table_name, order_number AS business_key, order_date AS date_text
    FROM current_order_header
    UNION ALL SELECT 'returned_item', return_code, return_date FROM current_returned_item
    UNION ALL SELECT 'product', product_number, introduction_date FROM current_product
    UNION ALL SELECT 'sales_staff', sales_staff_code, date_hired FROM current_sales_staff
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(date_text, '%Y-%m-%d')
                   WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                   THEN try_strptime(date_text, '%d-%m-%Y') END::DATE AS day
    FROM texts
)
SELECT table_name, business_key, date_text, CASE WHEN year(day) >= 1 THEN day END AS date_value FROM parsed
