-- The order rows that find their method, and whether each fits the warehouse's types.
SELECT o.extracted_at, o.order_number AS ORDER_TABLE_id, o.retailer_name AS RETAILER_name,
       o.retailer_contact_code AS RETAILER_CONTACT_id, o.sales_staff_code AS SALES_STAFF_id,
       o.order_date AS ORDER_DATE_date, o.order_method_code AS ORDER_METHOD_id,
       m.order_method_en AS ORDER_METHOD_name,
       (greatest(length(o.retailer_name), length(m.order_method_en)) > 80
        OR length(o.order_date) > 30) IS NOT TRUE AS fits
FROM order_header o JOIN lookup_rows m ON m.source_table = 'order_method' AND m.code = o.order_method_code
