-- The contact rows that find their lookups, and whether each fits the warehouse's types.
-- uses: reconciled_retailer_site, reconciled_country
SELECT p.extracted_at, p.retailer_contact_code AS RETAILER_CONTACT_id, p.retailer_site_code AS RETAILER_SITE_id,
       p.first_name AS FIRST_NAME_name, p.last_name AS LAST_NAME_name, p.job_position_en AS JOB_POSITION_name,
       CASE WHEN regexp_full_match(p.extension, '-?[0-9]+') THEN try_cast(p.extension AS INT) END AS EXTENSION_number,
       p.fax AS FAX_phone, p.e_mail AS EMAIL_address, p.gender AS GENDER_char, s.retailer_code AS RETAILER_id,
       s.address1 AS ADDRESS1_address, s.city AS CITY_name, s.region AS REGION_name, s.country_code AS COUNTRY_id,
       s.active_indicator = 1 AS ACTIVE_INDICATOR_bool, s.address2 AS ADDRESS2_address,
       s.postal_zone AS POSTAL_ZONE_code, c.country_en AS COUNTRY_name, c.language AS LANGUAGE_name,
       c.currency_name AS CURRENCY_name, c.flag_image AS FLAG_image,
       c.sales_territory_code AS SALES_TERRITORY_id, t.territory_name_en AS TERRITORY_name,
       (p.extension IS NOT NULL AND EXTENSION_number IS NULL OR s.active_indicator NOT IN (0, 1)
        OR greatest(length(p.first_name), length(p.last_name), length(p.job_position_en), length(p.e_mail),
                    length(s.address1), length(s.address2), length(s.city), length(s.region),
                    length(c.country_en), length(c.language), length(c.currency_name),
                    length(t.territory_name_en)) > 80
        OR length(c.flag_image) > 60 OR length(s.postal_zone) > 40 OR length(p.fax) > 30
        OR length(p.gender) > 1) IS NOT TRUE AS fits
FROM retailer_contact p
JOIN reconciled_retailer_site s ON s.retailer_site_code = p.retailer_site_code
JOIN reconciled_country c ON c.country_code = s.country_code
JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
