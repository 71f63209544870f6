-- uses: csv_fields
WITH cells AS (
    SELECT file_name, line_no, is_data, markers, len(fields) AS width,
           generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
    FROM csv_fields
), data AS (
    SELECT file_name, width, place, CASE WHEN NOT list_contains(markers, cell) THEN cell END AS value
    FROM cells WHERE is_data
)
SELECT h.file_name, h.place::INT AS column_position, h.cell AS column_name,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+'))
                 AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS present_values, count(d.place) - count(value) AS missing_values
FROM cells h LEFT JOIN data d USING (file_name, width, place)
WHERE h.line_no = 1
GROUP BY h.file_name, h.place, h.cell
