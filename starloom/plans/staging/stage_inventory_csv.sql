-- uses: checked_csv_lines
SELECT file_name, try_cast(numbers[1] AS INT) AS inventory_year, try_cast(numbers[2] AS INT) AS inventory_month,
       numbers[3] AS product_number, try_cast(numbers[4] AS INT) AS inventory_count
FROM checked_csv_lines
WHERE NOT is_forecast AND reason IS NULL
