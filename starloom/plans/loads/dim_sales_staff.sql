-- uses: staff_candidates
SELECT row_number() OVER (ORDER BY SALES_STAFF_id, extracted_at) AS SK_SALES_STAFF_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", * EXCLUDE (extracted_at, fits),
       CASE WHEN MANAGER_id IS NOT NULL THEN 0::BIGINT END AS SK_MANAGER_id
FROM staff_candidates
WHERE fits
