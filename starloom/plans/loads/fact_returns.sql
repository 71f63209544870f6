SELECT row_number() OVER (ORDER BY return_code, extracted_at) AS SK_RETURNS_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", return_code AS RETURNS_id, return_date AS RETURN_DATE_date,
       order_detail_code AS ORDER_DETAIL_id, return_reason_code AS RETURN_REASON_id,
       return_quantity AS RETURN_QUANTITY_number
FROM returned_item
WHERE (length(return_date) > 30) IS NOT TRUE
