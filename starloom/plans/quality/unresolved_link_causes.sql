-- uses: fact_orders, fact_order_details, fact_sales_target
WITH waiting(table_name, link_name, wanted) AS (
    SELECT 'Orders', 'SK_RETAILER_CONTACT_id', RETAILER_CONTACT_id FROM fact_orders WHERE SK_RETAILER_CONTACT_id = 0
    UNION ALL
    SELECT 'Orders', 'SK_SALES_STAFF_id', SALES_STAFF_id FROM fact_orders WHERE SK_SALES_STAFF_id = 0
    UNION ALL
    SELECT 'Order_Details', 'SK_PRODUCT_id', PRODUCT_id FROM fact_order_details WHERE SK_PRODUCT_id = 0
    UNION ALL
    SELECT 'Sales_Target', 'SK_SALES_STAFF_id', SALES_STAFF_id FROM fact_sales_target WHERE SK_SALES_STAFF_id = 0
    UNION ALL
    SELECT 'Sales_Target', 'SK_PRODUCT_id', PRODUCT_id FROM fact_sales_target WHERE SK_PRODUCT_id = 0
), delivered(link_name, wanted, found_lookups) AS (
    SELECT 'SK_PRODUCT_id', product_number, product_number IN (SELECT PRODUCT_id FROM product_candidates)
    FROM product
    UNION
    SELECT 'SK_SALES_STAFF_id', sales_staff_code, sales_staff_code IN (SELECT SALES_STAFF_id FROM staff_candidates)
    FROM sales_staff
    UNION
    SELECT 'SK_RETAILER_CONTACT_id', retailer_contact_code,
           retailer_contact_code IN (SELECT RETAILER_CONTACT_id FROM contact_candidates)
    FROM retailer_contact
)
SELECT table_name, link_name,
       CASE found_lookups WHEN true THEN 'rejected' WHEN false THEN 'dropped_by_lookup'
            ELSE 'never_delivered' END AS cause,
       count(DISTINCT wanted) AS key_count, count(*) AS row_count
FROM waiting LEFT JOIN delivered USING (link_name, wanted)
GROUP BY ALL
