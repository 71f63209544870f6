WITH texts(table_name, business_key, column_name, value) AS (
    SELECT 'order_header', order_number, unnest(['retailer_name', 'order_date']), unnest([retailer_name, order_date])
    FROM order_header
    UNION ALL SELECT 'returned_item', return_code, 'return_date', return_date FROM returned_item
    UNION ALL SELECT 'sales_target', id, 'retailer_name', retailer_name FROM sales_target
    UNION ALL SELECT 'retailer', retailer_code, 'company_name', company_name FROM retailer
    UNION ALL
    SELECT 'product', product_number, unnest(['introduction_date', 'product_image', 'language', 'product_name']),
           unnest([introduction_date, product_image, language, product_name])
    FROM product
    UNION ALL
    SELECT 'sales_staff', sales_staff_code,
           unnest(['first_name', 'last_name', 'position_en', 'work_phone', 'extension', 'fax', 'email', 'date_hired']),
           unnest([first_name, last_name, position_en, work_phone, extension, fax, email, date_hired])
    FROM sales_staff
    UNION ALL
    SELECT 'retailer_contact', retailer_contact_code,
           unnest(['first_name', 'last_name', 'job_position_en', 'extension', 'fax', 'e_mail', 'gender']),
           unnest([first_name, last_name, job_position_en, extension, fax, e_mail, gender])
    FROM retailer_contact
), numbers(table_name, business_key, column_name, too_large) AS (
    SELECT 'order_details', order_detail_code, unnest(['unit_cost', 'unit_price', 'unit_sale_price']),
           abs(unnest([unit_cost, unit_price, unit_sale_price])) >= 1000000000000000
    FROM order_details
    UNION ALL
    SELECT 'product', product_number, unnest(['production_cost', 'margin']),
           unnest([production_cost::TEXT NOT LIKE '%nan' AND abs(production_cost) >= 1e15,
                   margin::TEXT NOT LIKE '%nan' AND abs(margin) >= 0.9999999999995])
    FROM product
), findings AS (
    SELECT table_name, business_key, column_name, 'out_of_range' AS violation FROM numbers WHERE too_large
    UNION ALL
    SELECT table_name, business_key, column_name, 'not_integer' FROM texts
    WHERE column_name = 'extension' AND value IS NOT NULL
      AND NOT (regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL)
    UNION ALL
    SELECT table_name, business_key, column_name, 'too_long' FROM texts
    WHERE column_name <> 'extension'
      AND length(value) > CASE WHEN column_name = 'gender' THEN 1
                               WHEN column_name LIKE '%date%' OR column_name IN ('work_phone', 'fax') THEN 30
                               WHEN column_name = 'product_image' THEN 60 ELSE 80 END
)
SELECT table_name, business_key, column_name, violation, count(*) AS bad_rows FROM findings GROUP BY ALL
