SELECT row_number() OVER (ORDER BY code) AS SK_COURSE_id, TIMESTAMP '2025-03-02' AS "Timestamp",
       code AS COURSE_id, course_description AS COURSE_description
FROM lookup_rows
WHERE source_table = 'course'
