-- uses: current_sales_staff, current_retailer_contact
SELECT 'staff' AS person_kind, sales_staff_code AS person_code, first_name || ' ' || last_name AS full_name
FROM current_sales_staff
UNION ALL
SELECT 'contact', retailer_contact_code, first_name || ' ' || last_name FROM current_retailer_contact
