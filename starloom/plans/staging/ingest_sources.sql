SELECT origin_table, source_name, count(*) AS row_count
FROM (
    SELECT 'lookup_rows' AS origin_table, source_table AS source_name FROM lookup_rows
    UNION ALL SELECT 'staff_records', source_table FROM staff_records
    UNION ALL SELECT 'retailer_site', source_system FROM retailer_site
    UNION ALL SELECT 'csv_lines', split_part(file_name, '/', 1) FROM csv_lines
    UNION ALL SELECT 'order_details', 'order_details' FROM order_details
    UNION ALL SELECT 'order_header', 'order_header' FROM order_header
    UNION ALL SELECT 'returned_item', 'returned_item' FROM returned_item
    UNION ALL SELECT 'sales_target', 'sales_target' FROM sales_target
    UNION ALL SELECT 'product', 'product' FROM product
    UNION ALL SELECT 'sales_staff', 'sales_staff' FROM sales_staff
    UNION ALL SELECT 'retailer', 'retailer' FROM retailer
    UNION ALL SELECT 'retailer_contact', 'retailer_contact' FROM retailer_contact
)
GROUP BY ALL
