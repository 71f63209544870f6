-- uses: current_retailer_contact
WITH RECURSIVE people AS (
    SELECT retailer_contact_code AS code,
           CASE WHEN e_mail LIKE '%@%' THEN lower(trim(e_mail, ' ')) END AS mail,
           nullif(regexp_replace(fax, '[^0-9]', '', 'g'), '') AS fax_digits,
           nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM current_retailer_contact
), links AS (
    SELECT a.code AS here, b.code AS there FROM people a JOIN people b USING (mail)
    UNION
    SELECT a.code, b.code FROM people a JOIN people b USING (fax_digits, surname)
), reached(code, other) AS (
    SELECT code, code FROM people
    UNION
    SELECT code, there FROM reached JOIN links ON here = other
)
SELECT code AS retailer_contact_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY code
