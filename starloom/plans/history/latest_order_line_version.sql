SELECT *, dense_rank() OVER (PARTITION BY order_detail_code ORDER BY extracted_at) AS versions
FROM order_details
QUALIFY row_number() OVER (PARTITION BY order_detail_code ORDER BY extracted_at DESC) = 1
