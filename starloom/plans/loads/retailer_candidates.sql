-- The retailer rows that find their lookups, and whether each fits the warehouse's types.
-- uses: reconciled_country
SELECT r.extracted_at, r.retailer_code AS RETAILER_id, r.retailer_codemr AS RETAILER_MR_id,
       r.company_name AS COMPANY_name, r.retailer_type_code AS RETAILER_TYPE_id, h.retailer_name AS RETAILER_name,
       h.address1 AS ADDRESS1_address, h.address2 AS ADDRESS2_address, h.city AS CITY_name,
       h.region AS REGION_name, h.postal_zone AS POSTAL_ZONE_code, h.country_code AS COUNTRY_id,
       h.phone AS PHONE_phone, h.fax AS FAX_phone, h.segment_code::TEXT AS SEGMENT_code,
       k.retailer_type_en AS RETAILER_TYPE_name, s.language AS SEGMENT_LANGUAGE_code, c.country_en AS COUNTRY_name,
       c.currency_name AS CURRENCY_name, c.flag_image AS FLAG_image, c.sales_territory_code AS SALES_TERRITORY_id,
       c.language AS COUNTRY_LANGUAGE_code, t.territory_name_en AS TERRITORY_name,
       (greatest(length(r.company_name), length(h.retailer_name), length(h.address1), length(h.address2),
                 length(h.city), length(h.region), length(k.retailer_type_en), length(c.country_en),
                 length(c.currency_name), length(t.territory_name_en)) > 80
        OR length(c.flag_image) > 60
        OR greatest(length(h.postal_zone), length(s.language), length(c.language)) > 40
        OR greatest(length(h.phone), length(h.fax)) > 30) IS NOT TRUE AS fits
FROM retailer r
JOIN lookup_rows h ON h.source_table = 'retailer_headquarters' AND h.code = r.retailer_codemr
JOIN lookup_rows k ON k.source_table = 'retailer_type' AND k.code = r.retailer_type_code
JOIN lookup_rows s ON s.source_table = 'retailer_segment' AND s.code = h.segment_code
JOIN reconciled_country c ON c.country_code = h.country_code
JOIN lookup_rows t ON t.source_table = 'sales_territory' AND t.code = c.sales_territory_code
