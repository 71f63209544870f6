-- uses: site_cells
SELECT 'retailer_site' AS entity, * FROM site_cells WHERE sales_value <> crm_value
UNION ALL
SELECT 'country', code, 'country_en', s.country, c.country_en
FROM lookup_rows s JOIN lookup_rows c USING (code)
WHERE s.source_table = 'sales_country' AND c.source_table = 'crm_country' AND s.country <> c.country_en
