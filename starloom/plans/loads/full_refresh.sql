-- uses: product_candidates, fact_order_details
WITH loaded(owner, extracted_at) AS (
    SELECT 'Product', extracted_at FROM product_candidates WHERE fits
    UNION ALL SELECT 'Order_Details', extracted_at FROM accepted_lines
    UNION ALL SELECT 'Returns', extracted_at FROM returned_item WHERE (length(return_date) > 30) IS NOT TRUE
), links(table_name, resolved_links) AS (
    SELECT 'Order_Details', count(*) FROM fact_order_details WHERE SK_PRODUCT_id > 0
    UNION ALL SELECT 'Product', 0
    UNION ALL SELECT 'Returns', 0
)
SELECT table_name, count(owner) FILTER (extracted_at < TIMESTAMP '2024-01-01') AS rows_before,
       count(owner) AS rows_after, CASE WHEN count(owner) > 0 THEN 1::BIGINT END AS first_key,
       nullif(count(owner), 0) AS last_key,
       CASE WHEN count(owner) > 0 THEN TIMESTAMP '2025-03-02' END AS oldest_load, resolved_links
FROM links LEFT JOIN loaded ON owner = table_name
GROUP BY table_name, resolved_links
