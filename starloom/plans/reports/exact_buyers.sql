-- The true figures that approx_distinct_buyers estimates.
-- uses: dated_lines, current_product
SELECT product_type_code, year(order_day) AS order_year, count(*) AS line_count,
       count(DISTINCT retailer_contact_code) AS buyers
FROM dated_lines JOIN current_product USING (product_number)
WHERE product_type_code IS NOT NULL
GROUP BY product_type_code, ROLLUP (order_year)
