-- uses: site_cells
SELECT retailer_site_code, max(retailer_code) AS retailer_code, max(address1) AS address1,
       max(address2) AS address2, max(city) AS city, max(region) AS region, max(postal_zone) AS postal_zone,
       max(country_code) AS country_code, max(active_indicator) AS active_indicator
FROM retailer_site
WHERE source_system IN ('sales', 'crm')
  AND retailer_site_code NOT IN (SELECT code FROM site_cells WHERE sales_value <> crm_value)
GROUP BY retailer_site_code
