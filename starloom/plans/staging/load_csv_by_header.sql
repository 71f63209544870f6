-- uses: csv_fields
WITH headed AS (
    SELECT file_name, fields AS names,
           [CASE WHEN name IN ('INVENTORY_YEAR', 'INVENTORY_MONTH') THEN name[11:] ELSE name END
            FOR name IN fields] AS meanings,
           [list_position(meanings, heading)
            FOR heading IN ['PRODUCT_NUMBER', 'YEAR', 'MONTH', 'EXPECTED_VOLUME', 'INVENTORY_COUNT']] AS places
    FROM csv_fields
    WHERE line_no = 1 AND trim(line_text, ' ') <> ''
), matched AS (
    SELECT file_name, line_no,
           [CASE WHEN NOT list_contains(markers, fields[place]) THEN fields[place] END FOR place IN places] AS cells,
           [['product_number', 'plan_year', 'plan_month', 'expected_volume', 'inventory_count'][own]
            FOR own IN range(1, 6) IF places[own] IS NULL] AS missing,
           [names[place] FOR place IN range(1, len(names) + 1) IF NOT list_contains(places, place)] AS ignored
    FROM csv_fields JOIN headed USING (file_name)
    WHERE is_data AND line_no > 1 AND len(fields) = len(names)
)
SELECT file_name, line_no, try_cast(cells[1] AS BIGINT) AS product_number, try_cast(cells[2] AS INT) AS plan_year,
       try_cast(cells[3] AS INT) AS plan_month, try_cast(cells[4] AS INT) AS expected_volume,
       try_cast(cells[5] AS INT) AS inventory_count,
       CASE WHEN len(missing) > 0 THEN array_to_string(missing, ',') END AS missing_columns,
       CASE WHEN len(ignored) > 0 THEN array_to_string(ignored, ',') END AS unknown_columns
FROM matched
WHERE len([cell FOR cell IN cells IF NOT regexp_full_match(cell, '-?[0-9]+')]) = 0
  AND list_count(cells) = list_count([product_number, plan_year, plan_month, expected_volume, inventory_count])
