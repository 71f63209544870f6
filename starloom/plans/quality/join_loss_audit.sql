-- uses: reconciled_retailer_site, reconciled_country
-- Each source row is listed with the code that it brings to every step, and whether that code is found.
WITH trails(table_name, codes, found) AS (
    SELECT 'Product', [p.product_type_code, t.product_line_code], [t.code, l.code]
    FROM product p
    LEFT JOIN lookup_rows t ON t.source_table = 'product_type' AND t.code = p.product_type_code
    LEFT JOIN lookup_rows l ON l.source_table = 'product_line' AND l.code = t.product_line_code
    UNION ALL
    SELECT 'Sales_Staff', [s.sales_branch_code, b.country_code, c.sales_territory_code],
           [b.code, c.country_code, t.code]
    FROM sales_staff s
    LEFT JOIN lookup_rows b ON b.source_table = 'sales_branch' AND b.code = s.sales_branch_code
    LEFT JOIN reconciled_country c ON c.country_code = b.country_code
    LEFT JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
    UNION ALL
    SELECT 'Retailer_Contact', [p.retailer_site_code, s.country_code, c.sales_territory_code],
           [s.retailer_site_code, c.country_code, t.code]
    FROM retailer_contact p
    LEFT JOIN reconciled_retailer_site s ON s.retailer_site_code = p.retailer_site_code
    LEFT JOIN reconciled_country c ON c.country_code = s.country_code
    LEFT JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
    UNION ALL
    SELECT 'Retailer',
           [r.retailer_codemr, r.retailer_type_code, h.segment_code, h.country_code, c.sales_territory_code],
           [h.code, k.code, s.code, c.country_code, t.code]
    FROM retailer r
    LEFT JOIN lookup_rows h ON h.source_table = 'retailer_headquarters' AND h.code = r.retailer_codemr
    LEFT JOIN lookup_rows k ON k.source_table = 'retailer_type' AND k.code = r.retailer_type_code
    LEFT JOIN lookup_rows s ON s.source_table = 'retailer_segment' AND s.code = h.segment_code
    LEFT JOIN reconciled_country c ON c.country_code = h.country_code
    LEFT JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
    UNION ALL
    SELECT 'Orders', [o.order_method_code], [m.code]
    FROM order_header o LEFT JOIN lookup_rows m ON m.source_table = 'order_method' AND m.code = o.order_method_code
), steps AS (
    SELECT table_name, generate_subscripts(lookups, 1) AS step, unnest(lookups) AS lookup_name
    FROM (VALUES ('Product', ['product_type', 'product_line']),
                 ('Sales_Staff', ['sales_branch', 'country', 'sales_territory']),
                 ('Retailer_Contact', ['retailer_site', 'country', 'sales_territory']),
                 ('Retailer', ['retailer_headquarters', 'retailer_type', 'retailer_segment', 'country',
                               'sales_territory']),
                 ('Orders', ['order_method'])) AS chains(table_name, lookups)
)
SELECT s.table_name, step::INT AS step_no, lookup_name, count(t.table_name) AS rows_in,
       count(t.table_name) - count(codes[step]) AS lost_null_code,
       count(codes[step]) - count(found[step]) AS lost_no_match, count(found[step]) AS rows_out
FROM steps s
LEFT JOIN trails t ON t.table_name = s.table_name AND (step = 1 OR list_count(found[1:step - 1]) = step - 1)
GROUP BY s.table_name, step, lookup_name
