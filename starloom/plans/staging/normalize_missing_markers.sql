WITH listed AS (
    SELECT *, [first_name, last_name, job_position_en, extension, fax, e_mail, gender] AS texts
    FROM retailer_contact
), cleaned AS (
    SELECT *, [CASE WHEN trim(value, ' ') NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN value END
               FOR value IN texts] AS kept
    FROM listed
)
SELECT retailer_contact_code, retailer_site_code, kept[1] AS first_name, kept[2] AS last_name,
       kept[3] AS job_position_en, kept[4] AS extension, kept[5] AS fax, kept[6] AS e_mail, kept[7] AS gender,
       extracted_at, (list_count(texts) - list_count(kept))::INT AS cleared
FROM cleaned
