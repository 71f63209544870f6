SELECT s.retailer_site_code, b.code AS sales_branch_code, s.country_code, s.region,
       s.address1 AS address1_x, s.city AS city_x, s.postal_zone AS postal_zone_x,
       b.address1 AS address1_y, b.city AS city_y, b.postal_zone AS postal_zone_y
FROM retailer_site s
JOIN lookup_rows b ON s.country_code IS NOT DISTINCT FROM b.country_code AND s.region IS NOT DISTINCT FROM b.region
WHERE s.source_system = 'sales' AND b.source_table = 'sales_branch'
