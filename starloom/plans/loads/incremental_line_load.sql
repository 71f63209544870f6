-- uses: accepted_lines, append_product_versions
WITH lines AS (
    SELECT row_number() OVER (ORDER BY year(extracted_at), ORDER_DETAIL_id, extracted_at) AS SK_ORDER_DETAIL_id,
           make_date(year(extracted_at) + 1, 1, 1)::TIMESTAMP AS "Timestamp", ORDER_DETAIL_id, PRODUCT_id,
           QUANTITY_number
    FROM accepted_lines
), versions AS (
    SELECT *, min("Timestamp") OVER (PARTITION BY PRODUCT_id) AS first_load FROM append_product_versions
)
SELECT l.*,
       CASE WHEN l.PRODUCT_id IS NOT NULL THEN (
           SELECT coalesce(max(v.SK_PRODUCT_id), 0) FROM versions v
           WHERE v.PRODUCT_id = l.PRODUCT_id AND v."Timestamp" <= greatest(l."Timestamp", v.first_load)
       ) END AS SK_PRODUCT_id
FROM lines l
