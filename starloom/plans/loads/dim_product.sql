-- uses: product_candidates
SELECT row_number() OVER (ORDER BY PRODUCT_id, extracted_at) AS SK_PRODUCT_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", * EXCLUDE (extracted_at, fits)
FROM product_candidates
WHERE fits
