-- uses: fact_sales_forecast, monthly_units
WITH forecasts AS (
    SELECT PRODUCT_id, YEAR_number, MONTH_number, max(EXPECTED_VOLUME_number) AS expected
    FROM fact_sales_forecast
    WHERE YEAR_number BETWEEN 1 AND 9999 AND MONTH_number BETWEEN 1 AND 12 AND EXPECTED_VOLUME_number IS NOT NULL
    GROUP BY ALL
)
SELECT PRODUCT_id AS product_number, count(*) AS month_count, sum(expected)::BIGINT AS forecast_units,
       coalesce(sum(units), 0)::BIGINT AS sold_units,
       sum(abs(expected - coalesce(units, 0)))::BIGINT AS absolute_error,
       CASE WHEN sold_units > 0 THEN absolute_error / sold_units END AS error_share
FROM forecasts
LEFT JOIN monthly_units s
       ON s.product_number = PRODUCT_id AND year(s.month) = YEAR_number AND month(s.month) = MONTH_number
GROUP BY PRODUCT_id
