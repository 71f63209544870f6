SELECT row_number() OVER (ORDER BY code) AS SK_SATISFACTION_TYPE_id, TIMESTAMP '2025-03-02' AS "Timestamp",
       code AS SATISFACTION_TYPE_id, satisfaction_type_description AS SATISFACTION_TYPE_description
FROM lookup_rows
WHERE source_table = 'satisfaction_type'
