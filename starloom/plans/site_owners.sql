-- The sites that belong to exactly one known retailer.
SELECT retailer_site_code, min(retailer_code) AS retailer_code
FROM retailer_site
GROUP BY retailer_site_code
HAVING count(DISTINCT retailer_code) = 1
