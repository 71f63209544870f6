-- uses: contact_candidates
SELECT row_number() OVER (ORDER BY RETAILER_CONTACT_id, extracted_at) AS SK_RETAILER_CONTACT_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", * EXCLUDE (extracted_at, fits),
       CASE WHEN RETAILER_id IS NOT NULL THEN 0::BIGINT END AS SK_RETAILER_id
FROM contact_candidates
WHERE fits
