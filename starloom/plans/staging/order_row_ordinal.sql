SELECT row_number() OVER (ORDER BY extracted_at, order_number) - 1 AS SURROGATE_KEY,
       order_number, extracted_at, order_method_en
FROM order_header JOIN lookup_rows ON source_table = 'order_method' AND code = order_method_code
