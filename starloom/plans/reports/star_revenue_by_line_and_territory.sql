-- uses: fact_order_details, fact_orders
WITH lines AS (
    SELECT * FROM fact_order_details
    QUALIFY SK_ORDER_DETAIL_id = max(SK_ORDER_DETAIL_id) OVER (PARTITION BY ORDER_DETAIL_id)
), headers AS (
    SELECT * FROM fact_orders QUALIFY SK_ORDER_TABLE_id = max(SK_ORDER_TABLE_id) OVER (PARTITION BY ORDER_TABLE_id)
)
SELECT CASE WHEN regexp_full_match(ORDER_DATE_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND ORDER_DATE_date NOT LIKE '0000%'
            THEN year(try_cast(ORDER_DATE_date AS DATE)) END::INT AS order_year,
       PRODUCT_LINE_name AS product_line, TERRITORY_name AS territory, count(*) AS line_count,
       coalesce(sum(QUANTITY_number), 0)::BIGINT AS units,
       coalesce(sum(QUANTITY_number * UNIT_SALE_PRICE_money), 0)::DECIMAL(38, 2) AS revenue
FROM lines
JOIN headers USING (ORDER_TABLE_id)
LEFT JOIN dim_product USING (SK_PRODUCT_id)
LEFT JOIN dim_sales_staff USING (SK_SALES_STAFF_id)
GROUP BY 1, 2, 3
