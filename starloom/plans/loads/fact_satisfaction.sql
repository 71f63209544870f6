SELECT row_number() OVER (ORDER BY year NULLS FIRST, sales_staff_code NULLS FIRST,
                                   satisfaction_type_code NULLS FIRST) AS SK_Satisfaction,
       TIMESTAMP '2025-03-02' AS "Timestamp", year AS YEAR_number, sales_staff_code AS SALES_STAFF_id,
       satisfaction_type_code AS SATISFACTION_TYPE_id
FROM staff_records
WHERE source_table = 'satisfaction'
