SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'order_details', 'order_number', order_number FROM order_details ANTI JOIN order_header USING (order_number)
    UNION ALL
    SELECT 'order_details', 'product_number', product_number FROM order_details ANTI JOIN product USING (product_number)
    UNION ALL
    SELECT 'order_header', 'sales_staff_code', sales_staff_code
    FROM order_header ANTI JOIN sales_staff USING (sales_staff_code)
    UNION ALL
    SELECT 'order_header', 'retailer_contact_code', retailer_contact_code
    FROM order_header ANTI JOIN retailer_contact USING (retailer_contact_code)
    UNION ALL
    SELECT 'returned_item', 'order_detail_code', order_detail_code
    FROM returned_item ANTI JOIN order_details USING (order_detail_code)
    UNION ALL
    SELECT 'sales_target', 'sales_staff_code', sales_staff_code
    FROM sales_target ANTI JOIN sales_staff USING (sales_staff_code)
    UNION ALL
    SELECT 'sales_target', 'product_number', product_number FROM sales_target ANTI JOIN product USING (product_number)
    UNION ALL
    SELECT 'sales_target', 'retailer_code', retailer_code FROM sales_target ANTI JOIN retailer USING (retailer_code)
) AS unmatched(table_name, column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
