-- uses: fact_sales_target
SELECT 'Product' AS table_name, 1 AS finished_in_attempt, count(*) AS loaded_rows, count(*) AS last_key,
       0::BIGINT AS resolved_links
FROM dim_product
UNION ALL
SELECT 'Sales_Staff', 2, count(*), count(*), 0 FROM dim_sales_staff
UNION ALL
SELECT 'Sales_Target', 2, count(*), count(*),
       count(*) FILTER (SK_SALES_STAFF_id > 0) + count(*) FILTER (SK_PRODUCT_id > 0)
FROM fact_sales_target
