-- All the values among which approx_line_value_quantiles chooses.
-- uses: valued_lines, current_product
SELECT product_type_code, list(revenue ORDER BY revenue) AS line_values
FROM valued_lines LEFT JOIN current_product USING (product_number)
WHERE quantity IS NOT NULL AND unit_sale_price IS NOT NULL
GROUP BY product_type_code
