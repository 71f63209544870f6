-- Every CSV line with its fields, without their enclosing quotes and spaces.
SELECT *,
       [CASE WHEN length(field) > 1 AND field LIKE '"%"' THEN trim(replace(field[2:-2], '""', '"'), ' ')
             ELSE field END
        FOR field IN [trim(raw, ' ')
                      FOR raw IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)]] AS fields,
       ['', 'NA', 'N/A', 'NULL', 'NaN', 'None'] AS markers,
       line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data
FROM csv_lines
