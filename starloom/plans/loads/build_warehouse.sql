-- uses: dim_product, dim_sales_staff, dim_retailer_contact, dim_retailer, dim_course, dim_satisfaction_type
-- uses: dim_return_reason, fact_orders, fact_order_details, fact_returns, fact_sales_target
-- uses: fact_sales_forecast, fact_training, fact_satisfaction
WITH sizes(table_name, payload_columns, loaded_rows, offered_rows) AS (
    SELECT 'Product', 12, count(*), (SELECT count(*) FROM product_candidates) FROM dim_product
    UNION ALL SELECT 'Sales_Staff', 23, count(*), (SELECT count(*) FROM staff_candidates) FROM dim_sales_staff
    UNION ALL SELECT 'Retailer_Contact', 23, count(*), (SELECT count(*) FROM contact_candidates)
              FROM dim_retailer_contact
    UNION ALL SELECT 'Retailer', 22, count(*), (SELECT count(*) FROM retailer_candidates) FROM dim_retailer
    UNION ALL SELECT 'Course', 2, count(*), count(*) FROM dim_course
    UNION ALL SELECT 'Satisfaction_Type', 2, count(*), count(*) FROM dim_satisfaction_type
    UNION ALL SELECT 'Return_Reason', 2, count(*), count(*) FROM dim_return_reason
    UNION ALL SELECT 'Orders', 7, count(*), (SELECT count(*) FROM order_candidates) FROM fact_orders
    UNION ALL SELECT 'Order_Details', 7, count(*), (SELECT count(*) FROM order_details) FROM fact_order_details
    UNION ALL SELECT 'Returns', 5, count(*), (SELECT count(*) FROM returned_item) FROM fact_returns
    UNION ALL SELECT 'Sales_Target', 5, count(*), (SELECT count(*) FROM sales_target) FROM fact_sales_target
    UNION ALL SELECT 'Sales_Forecast', 4, count(*), (SELECT count(*) FROM checked_csv_lines WHERE is_forecast)
              FROM fact_sales_forecast
    UNION ALL SELECT 'Training', 3, count(*), count(*) FROM fact_training
    UNION ALL SELECT 'Satisfaction', 3, count(*), count(*) FROM fact_satisfaction
), links(owner, link) AS (
    SELECT 'Sales_Staff', SK_MANAGER_id FROM dim_sales_staff
    UNION ALL SELECT 'Retailer_Contact', SK_RETAILER_id FROM dim_retailer_contact
    UNION ALL SELECT 'Orders', unnest([SK_RETAILER_CONTACT_id, SK_SALES_STAFF_id]) FROM fact_orders
    UNION ALL SELECT 'Order_Details', SK_PRODUCT_id FROM fact_order_details
    UNION ALL SELECT 'Sales_Target', unnest([SK_SALES_STAFF_id, SK_PRODUCT_id]) FROM fact_sales_target
)
SELECT table_name, payload_columns, loaded_rows, offered_rows - loaded_rows AS rejected_rows,
       count(owner) FILTER (link > 0) AS resolved_links, count(owner) FILTER (link = 0) AS unresolved_links,
       count(owner) FILTER (link IS NULL) AS null_links
FROM sizes LEFT JOIN links ON owner = table_name
GROUP BY ALL
