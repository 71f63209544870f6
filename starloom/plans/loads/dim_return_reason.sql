SELECT row_number() OVER (ORDER BY code) AS SK_RETURN_REASON_id, TIMESTAMP '2025-03-02' AS "Timestamp",
       code AS RETURN_REASON_id, return_description_en AS RETURN_REASON_description
FROM lookup_rows
WHERE source_table = 'return_reason'
