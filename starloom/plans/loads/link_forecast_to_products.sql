-- uses: fact_sales_forecast, newest_product_keys
SELECT f.SK_PRODUCT_id AS SK_Sales_Forecast, PRODUCT_id, YEAR_number, MONTH_number, EXPECTED_VOLUME_number,
       coalesce(newest_key, 0) AS SK_PRODUCT_id
FROM fact_sales_forecast f LEFT JOIN newest_product_keys USING (PRODUCT_id)
