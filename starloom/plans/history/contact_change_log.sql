WITH cells AS (
    SELECT retailer_contact_code, extracted_at,
           unnest(['retailer_site_code', 'first_name', 'last_name', 'job_position_en', 'extension', 'fax',
                   'e_mail', 'gender']) AS column_name,
           unnest([retailer_site_code::TEXT, first_name, last_name, job_position_en, extension, fax,
                   e_mail, gender]) AS value
    FROM (SELECT DISTINCT * FROM retailer_contact)
)
SELECT retailer_contact_code, extracted_at AS changed_at, column_name,
       lag(value) OVER history AS old_value, value AS new_value
FROM cells
WINDOW history AS (PARTITION BY retailer_contact_code, column_name ORDER BY extracted_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
