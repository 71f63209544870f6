-- One row per site and column, with each system's value as text.
WITH cells AS (
    SELECT retailer_site_code AS code, source_system,
           unnest(['retailer_code', 'address1', 'address2', 'city', 'region', 'postal_zone', 'country_code',
                   'active_indicator']) AS column_name,
           unnest([retailer_code::TEXT, address1, address2, city, region, postal_zone, country_code::TEXT,
                   active_indicator::TEXT]) AS value
    FROM retailer_site
    WHERE source_system IN ('sales', 'crm')
)
SELECT code, column_name,
       max(value) FILTER (source_system = 'sales') AS sales_value,
       max(value) FILTER (source_system = 'crm') AS crm_value
FROM cells
GROUP BY ALL
