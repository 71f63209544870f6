-- uses: product_candidates
SELECT row_number() OVER (ORDER BY year(extracted_at), PRODUCT_id, extracted_at) AS SK_PRODUCT_id,
       make_date(year(extracted_at) + 1, 1, 1)::TIMESTAMP AS "Timestamp", PRODUCT_id, PRODUCT_name,
       PRODUCT_TYPE_id, PRODUCT_PRODUCTION_COST_money, PRODUCT_MARGIN_percentage
FROM product_candidates
WHERE fits
