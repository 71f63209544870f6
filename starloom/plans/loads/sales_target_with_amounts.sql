SELECT row_number() OVER (ORDER BY id) AS SK_TARGET_id, TIMESTAMP '2025-03-02' AS "Timestamp", id AS TARGET_id,
       sales_staff_code AS SALES_STAFF_id, sales_year AS SALES_YEAR_number, sales_period AS SALES_PERIOD_number,
       product_number AS PRODUCT_id, try_cast(target_amount AS DECIMAL(19, 4)) AS TARGET_AMOUNT_money,
       retailer_code AS RETAILER_id
FROM sales_target
WHERE (abs(target_amount) >= 1000000000000000) IS NOT TRUE
