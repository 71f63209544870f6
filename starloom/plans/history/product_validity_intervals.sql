WITH versions AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN production_cost::TEXT NOT LIKE '%nan' THEN production_cost END AS production_cost,
        CASE WHEN margin::TEXT NOT LIKE '%nan' THEN margin END AS margin
    )
    FROM product
), starts AS (
    SELECT *, struct_pack(introduction_date, product_type_code, production_cost, margin, product_image,
                          language, product_name, description) AS content
    FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_number ORDER BY extracted_at)
)
SELECT product_number, (row_number() OVER history)::INT AS version_no, extracted_at AS valid_from,
       lead(extracted_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
       product_name, product_type_code, production_cost
FROM starts
WINDOW history AS (PARTITION BY product_number ORDER BY extracted_at)
