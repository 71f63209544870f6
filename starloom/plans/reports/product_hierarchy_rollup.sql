-- uses: valued_lines, current_product
SELECT CASE grouping(t.product_line_code, p.product_type_code, l.product_number)
            WHEN 0 THEN 'product' WHEN 1 THEN 'type' WHEN 3 THEN 'line' ELSE 'total' END AS grain,
       t.product_line_code, p.product_type_code, l.product_number, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue
FROM valued_lines l
LEFT JOIN current_product p ON p.product_number = l.product_number
LEFT JOIN lookup_rows t ON t.source_table = 'product_type' AND t.code = p.product_type_code
GROUP BY ROLLUP (t.product_line_code, p.product_type_code, l.product_number)
