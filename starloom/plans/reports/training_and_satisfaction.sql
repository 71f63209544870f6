WITH scores AS (
    SELECT sales_staff_code, year,
           avg(DISTINCT satisfaction_type_code)
               FILTER (source_table = 'satisfaction' AND satisfaction_type_code BETWEEN 1 AND 5) AS score,
           count(DISTINCT course_code) FILTER (source_table = 'training') AS courses
    FROM staff_records
    WHERE sales_staff_code IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT s.year AS survey_year, s.courses::INT AS courses, count(*) AS staff_count, avg(s.score) AS mean_score,
       count(earlier.score) AS compared_count, count(*) FILTER (s.score > earlier.score) AS improved_count
FROM scores s
LEFT JOIN scores earlier ON earlier.sales_staff_code = s.sales_staff_code AND earlier.year = s.year::BIGINT - 1
WHERE s.score IS NOT NULL
GROUP BY s.year, s.courses
