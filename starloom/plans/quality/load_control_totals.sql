-- uses: dim_product
SELECT date_trunc('month', extracted_at)::DATE AS extract_month,
       CASE WHEN greatest(abs(unit_cost), abs(unit_price), abs(unit_sale_price)) >= 1000000000000000 THEN 'rejected'
            WHEN product_number IS NULL THEN 'no_product'
            WHEN product_number IN (SELECT PRODUCT_id FROM dim_product) THEN 'linked'
            ELSE 'unresolved' END AS outcome,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_sale_price::DECIMAL(28, 2)), 0) AS revenue
FROM order_details
GROUP BY 1, 2
