SELECT code AS country_code, coalesce(s.country, c.country_en) AS country_en, s.language, s.currency_name,
       c.flag_image, c.sales_territory_code
FROM (SELECT * FROM lookup_rows WHERE source_table = 'sales_country') s
FULL JOIN (SELECT * FROM lookup_rows WHERE source_table = 'crm_country') c USING (code)
WHERE (s.country <> c.country_en) IS NOT TRUE
