-- uses: valued_lines, orders_with_day, current_product, current_sales_staff, current_retailer_contact
-- uses: current_returned_item
SELECT l.order_detail_code, l.order_number, o.order_day, m.order_method_en, l.product_number, p.product_name,
       t.product_type_en, n.product_line_en, s.last_name AS staff_last_name, b.city AS branch_city,
       c.last_name AS contact_last_name, l.quantity, l.revenue, l.gross_profit,
       (SELECT coalesce(sum(return_quantity), 0) FROM current_returned_item r
        WHERE r.order_detail_code = l.order_detail_code)::BIGINT AS returned_units
FROM valued_lines l
LEFT JOIN orders_with_day o ON o.order_number = l.order_number
LEFT JOIN lookup_rows m ON m.source_table = 'order_method' AND m.code = o.order_method_code
LEFT JOIN current_product p ON p.product_number = l.product_number
LEFT JOIN lookup_rows t ON t.source_table = 'product_type' AND t.code = p.product_type_code
LEFT JOIN lookup_rows n ON n.source_table = 'product_line' AND n.code = t.product_line_code
LEFT JOIN current_sales_staff s ON s.sales_staff_code = o.sales_staff_code
LEFT JOIN lookup_rows b ON b.source_table = 'sales_branch' AND b.code = s.sales_branch_code
LEFT JOIN current_retailer_contact c ON c.retailer_contact_code = o.retailer_contact_code
