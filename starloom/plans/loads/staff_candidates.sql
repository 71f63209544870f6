-- The seller rows that find their lookups, and whether each fits the warehouse's types.
-- uses: reconciled_country
SELECT s.extracted_at, s.sales_staff_code AS SALES_STAFF_id, s.first_name AS FIRST_NAME_name,
       s.last_name AS LAST_NAME_name, s.position_en AS POSITION_name, s.work_phone AS WORK_PHONE_phone,
       CASE WHEN regexp_full_match(s.extension, '-?[0-9]+') THEN try_cast(s.extension AS INT) END AS EXTENSION_number,
       s.fax AS FAX_phone, s.email AS EMAIL_address, s.date_hired AS DATE_HIRED_date,
       s.manager_code AS MANAGER_id, s.sales_branch_code AS SALES_BRANCH_id, b.address1 AS ADDRESS1_address,
       b.address2 AS ADDRESS2_address, b.city AS CITY_name, b.region AS REGION_name,
       b.postal_zone AS POSTAL_ZONE_code, b.country_code AS COUNTRY_id, c.country_en AS COUNTRY_name,
       c.language AS LANGUAGE_name, c.currency_name AS CURRENCY_name, c.flag_image AS FLAG_image,
       c.sales_territory_code AS SALES_TERRITORY_id, t.territory_name_en AS TERRITORY_name,
       (s.extension IS NOT NULL AND EXTENSION_number IS NULL
        OR greatest(length(s.first_name), length(s.last_name), length(s.position_en), length(s.email),
                    length(b.address1), length(b.address2), length(b.city), length(b.region),
                    length(c.country_en), length(c.language), length(c.currency_name),
                    length(t.territory_name_en)) > 80
        OR length(c.flag_image) > 60 OR length(b.postal_zone) > 40
        OR greatest(length(s.work_phone), length(s.fax), length(s.date_hired)) > 30) IS NOT TRUE AS fits
FROM sales_staff s
JOIN lookup_rows b ON b.source_table = 'sales_branch' AND b.code = s.sales_branch_code
JOIN reconciled_country c ON c.country_code = b.country_code
JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
