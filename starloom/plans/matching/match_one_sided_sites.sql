-- DuckDB measures edits in bytes, so both addresses are first respelled with one ASCII character per character.
WITH one_sided AS (
    SELECT retailer_site_code, min(source_system) AS side, min(retailer_code) AS retailer_code,
           nullif(lower(trim(min(address1), ' ')), '') AS address
    FROM retailer_site
    WHERE source_system IN ('sales', 'crm')
    GROUP BY retailer_site_code
    HAVING count(DISTINCT source_system) = 1
)
SELECT s.retailer_site_code AS sales_site_code, c.retailer_site_code AS crm_site_code, retailer_code,
       levenshtein(
           array_to_string([chr(instr(s.address || c.address, x)::INT) FOR x IN string_split(s.address, '')], ''),
           array_to_string([chr(instr(s.address || c.address, x)::INT) FOR x IN string_split(c.address, '')], '')
       )::INT AS distance
FROM one_sided s JOIN one_sided c USING (retailer_code)
WHERE s.side = 'sales' AND c.side = 'crm' AND s.address IS NOT NULL AND c.address IS NOT NULL AND distance <= 2
