-- uses: current_order_details, orders_with_day
SELECT l.order_detail_code, l.product_number, o.order_day, p.extracted_at AS version_extracted_at,
       p.product_type_code,
       CASE WHEN p.production_cost::TEXT NOT LIKE '%nan' THEN p.production_cost END AS production_cost
FROM current_order_details l
LEFT JOIN orders_with_day o USING (order_number)
LEFT JOIN product p ON p.product_number = l.product_number AND p.extracted_at::DATE <= o.order_day
QUALIFY row_number() OVER (PARTITION BY l.order_detail_code ORDER BY p.extracted_at DESC) = 1
