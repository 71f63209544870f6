-- uses: current_order_details, current_returned_item
SELECT order_detail_code, order_number, product_number, quantity, count(*) AS return_count,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_units
FROM current_order_details JOIN current_returned_item USING (order_detail_code)
GROUP BY order_detail_code, order_number, product_number, quantity
HAVING returned_units > quantity
