WITH deliveries(table_name, business_key, extracted_at) AS (
    SELECT 'order_details', order_detail_code, extracted_at FROM order_details
    UNION ALL SELECT 'order_header', order_number, extracted_at FROM order_header
    UNION ALL SELECT 'returned_item', return_code, extracted_at FROM returned_item
    UNION ALL SELECT 'product', product_number, extracted_at FROM product
    UNION ALL SELECT 'sales_staff', sales_staff_code, extracted_at FROM sales_staff
    UNION ALL SELECT 'retailer', retailer_code, extracted_at FROM retailer
    UNION ALL SELECT 'retailer_contact', retailer_contact_code, extracted_at FROM retailer_contact
), per_key AS (
    SELECT table_name, count(DISTINCT extracted_at) AS versions, count(*) AS delivered
    FROM deliveries
    GROUP BY table_name, business_key
)
SELECT table_name, versions, count(*) AS key_count, sum(delivered)::BIGINT AS row_count,
       sum(delivered - versions)::BIGINT AS repeated_rows
FROM per_key
GROUP BY table_name, versions
