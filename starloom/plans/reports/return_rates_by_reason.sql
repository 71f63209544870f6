-- uses: current_order_details, current_returned_item, current_product
WITH lines AS (
    SELECT order_detail_code, product_type_code,
           coalesce(sum(quantity) OVER (PARTITION BY product_type_code), 0)::BIGINT AS sold_units
    FROM current_order_details LEFT JOIN current_product USING (product_number)
)
SELECT product_type_code, return_reason_code, count(*) AS return_count,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_units, sold_units,
       CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate
FROM current_returned_item JOIN lines USING (order_detail_code)
GROUP BY product_type_code, return_reason_code, sold_units
