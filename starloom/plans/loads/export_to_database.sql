SELECT row_number() OVER (ORDER BY id) AS SK_TARGET_id, TIMESTAMP '2025-03-02' AS "Timestamp", id AS TARGET_id,
       sales_staff_code AS SALES_STAFF_id, product_number AS PRODUCT_id, retailer_code AS RETAILER_id,
       retailer_name AS RETAILER_name
FROM sales_target
WHERE (length(retailer_name) > 80) IS NOT TRUE
