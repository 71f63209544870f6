-- The product rows that find their lookups, and whether each fits the warehouse's types.
SELECT p.extracted_at, p.product_number AS PRODUCT_id, p.introduction_date AS PRODUCT_INTRODUCTION_DATE_date,
       p.product_type_code AS PRODUCT_TYPE_id,
       try_cast(p.production_cost::TEXT AS DECIMAL(19, 4)) AS PRODUCT_PRODUCTION_COST_money,
       try_cast(try_cast(p.margin::TEXT AS DECIMAL(30, 12)) AS DECIMAL(12, 12)) AS PRODUCT_MARGIN_percentage,
       p.product_image AS PRODUCT_image, p.language AS LANGUAGE_name, p.product_name AS PRODUCT_name,
       p.description AS PRODUCT_description, t.product_line_code AS PRODUCT_LINE_id,
       t.product_type_en AS PRODUCT_TYPE_name, l.product_line_en AS PRODUCT_LINE_name,
       (p.production_cost::TEXT NOT LIKE '%nan' AND PRODUCT_PRODUCTION_COST_money IS NULL
        OR p.margin::TEXT NOT LIKE '%nan' AND PRODUCT_MARGIN_percentage IS NULL
        OR greatest(length(p.language), length(p.product_name), length(t.product_type_en),
                    length(l.product_line_en)) > 80
        OR length(p.product_image) > 60 OR length(p.introduction_date) > 30) IS NOT TRUE AS fits
FROM product p
JOIN lookup_rows t ON t.source_table = 'product_type' AND t.code = p.product_type_code
JOIN lookup_rows l ON l.source_table = 'product_line' AND l.code = t.product_line_code
