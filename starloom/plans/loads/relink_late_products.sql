-- uses: product_candidates, accepted_lines
WITH versions AS (
    SELECT PRODUCT_id, extracted_at >= TIMESTAMP '2024-01-01' AS is_late,
           row_number() OVER (ORDER BY is_late, PRODUCT_id, extracted_at) AS version_key
    FROM product_candidates
    WHERE fits
), newest AS (
    SELECT PRODUCT_id, max(version_key) FILTER (NOT is_late) AS early_key, max(version_key) AS final_key
    FROM versions
    GROUP BY PRODUCT_id
)
SELECT row_number() OVER (ORDER BY ORDER_DETAIL_id, extracted_at) AS SK_ORDER_DETAIL_id, ORDER_DETAIL_id,
       PRODUCT_id, CASE WHEN PRODUCT_id IS NOT NULL THEN coalesce(early_key, 0) END AS key_before,
       CASE WHEN PRODUCT_id IS NOT NULL THEN coalesce(early_key, final_key, 0) END AS SK_PRODUCT_id
FROM accepted_lines LEFT JOIN newest USING (PRODUCT_id)
