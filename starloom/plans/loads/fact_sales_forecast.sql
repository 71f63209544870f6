-- uses: checked_csv_lines
SELECT row_number() OVER (ORDER BY numbers[1], numbers[2] NULLS FIRST, numbers[3] NULLS FIRST,
                                   numbers[4] NULLS FIRST) AS SK_PRODUCT_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", numbers[1] AS PRODUCT_id, try_cast(numbers[2] AS INT) AS YEAR_number,
       try_cast(numbers[3] AS INT) AS MONTH_number, try_cast(numbers[4] AS INT) AS EXPECTED_VOLUME_number
FROM checked_csv_lines
WHERE is_forecast AND reason IS NULL
