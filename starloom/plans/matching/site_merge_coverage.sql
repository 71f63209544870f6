-- uses: site_cells
SELECT column_name,
       count(code) FILTER (sales_value = crm_value) AS agree,
       count(code) FILTER (sales_value <> crm_value) AS conflict,
       count(code) FILTER (sales_value IS NOT NULL AND crm_value IS NULL) AS sales_only,
       count(code) FILTER (sales_value IS NULL AND crm_value IS NOT NULL) AS crm_only,
       count(code) FILTER (sales_value IS NULL AND crm_value IS NULL) AS neither
FROM (VALUES ('retailer_code'), ('address1'), ('address2'), ('city'), ('region'), ('postal_zone'),
             ('country_code'), ('active_indicator')) AS compared(column_name)
LEFT JOIN site_cells USING (column_name)
GROUP BY column_name
