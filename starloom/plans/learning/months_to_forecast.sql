-- The rows of demand_forecast, with the naive forecast that it has to beat.
-- uses: monthly_units
WITH wanted AS (
    SELECT product_number, make_date(2024, unnest([7, 8, 9, 10, 11, 12]), 1) AS forecast_month
    FROM monthly_units
    WHERE product_number IS NOT NULL AND month < DATE '2024-07-01'
    GROUP BY product_number
)
SELECT w.*, coalesce(actual.units, 0)::BIGINT AS actual_units, coalesce(earlier.units, 0)::BIGINT AS year_before
FROM wanted w
LEFT JOIN monthly_units actual ON actual.product_number = w.product_number AND actual.month = forecast_month
LEFT JOIN monthly_units earlier
       ON earlier.product_number = w.product_number AND earlier.month + INTERVAL 1 YEAR = forecast_month
