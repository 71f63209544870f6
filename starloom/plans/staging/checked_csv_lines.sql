-- The data lines of the planning files, with their values and the reason to reject them, if any.
-- uses: csv_fields
WITH planning AS (
    SELECT file_name, line_no, line_text,
           file_name LIKE 'forecast/%' AS is_forecast,
           CASE WHEN file_name LIKE 'forecast/%' THEN 1 ELSE 3 END AS product_field,
           [CASE WHEN NOT list_contains(markers, field) THEN field END FOR field IN fields] AS cells
    FROM csv_fields
    WHERE is_data AND (file_name LIKE 'forecast/%' OR file_name LIKE 'inventory/%')
)
SELECT file_name, line_no, line_text, is_forecast,
       [try_cast(cell AS BIGINT) FOR cell IN cells] AS numbers,
       CASE WHEN len(cells) <> 4 THEN 'field_count'
            WHEN len([cell FOR cell IN cells IF NOT regexp_full_match(cell, '-?[0-9]+')]) > 0 THEN 'not_integer'
            WHEN len([place FOR place IN [1, 2, 3, 4]
                      IF cells[place] IS NOT NULL
                         AND CASE WHEN place = product_field THEN try_cast(cells[place] AS BIGINT)
                                  ELSE try_cast(cells[place] AS INT) END IS NULL]) > 0 THEN 'out_of_range'
            WHEN is_forecast AND cells[1] IS NULL THEN 'missing_key' END AS reason
FROM planning
