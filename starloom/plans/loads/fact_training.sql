SELECT row_number() OVER (ORDER BY year NULLS FIRST, sales_staff_code NULLS FIRST,
                                   course_code NULLS FIRST) AS SK_Training,
       TIMESTAMP '2025-03-02' AS "Timestamp", year AS YEAR_number, sales_staff_code AS SALES_STAFF_id,
       course_code AS COURSE_id
FROM staff_records
WHERE source_table = 'training'
