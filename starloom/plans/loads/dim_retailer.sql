-- uses: retailer_candidates
SELECT row_number() OVER (ORDER BY RETAILER_id, extracted_at) AS SK_RETAILER_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", * EXCLUDE (extracted_at, fits)
FROM retailer_candidates
WHERE fits
