-- uses: accepted_lines, newest_product_keys
SELECT row_number() OVER (ORDER BY ORDER_DETAIL_id, extracted_at) AS SK_ORDER_DETAIL_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", l.* EXCLUDE (extracted_at),
       CASE WHEN l.PRODUCT_id IS NOT NULL THEN coalesce(newest_key, 0) END AS SK_PRODUCT_id
FROM accepted_lines l LEFT JOIN newest_product_keys USING (PRODUCT_id)
