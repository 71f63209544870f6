-- uses: append_product_versions, incremental_line_load
WITH versions (table_name, surrogate_key, business_key, "Timestamp", product_link) AS (
    SELECT 'Product', SK_PRODUCT_id, PRODUCT_id, "Timestamp", NULL FROM append_product_versions
    UNION ALL
    SELECT 'Order_Details', SK_ORDER_DETAIL_id, ORDER_DETAIL_id, "Timestamp", SK_PRODUCT_id FROM incremental_line_load
), judged AS (
    SELECT *, lead("Timestamp") OVER (PARTITION BY table_name, business_key ORDER BY surrogate_key) AS replaced_at,
           CASE WHEN replaced_at IS NULL THEN 'newest'
                WHEN replaced_at > TIMESTAMP '2025-01-01' THEN 'recent' ELSE 'linked' END AS kept_as
    FROM versions
)
SELECT table_name, surrogate_key, business_key, "Timestamp", kept_as,
       CASE WHEN table_name = 'Product' THEN (
           SELECT count(*) FROM judged line WHERE line.product_link = own.surrogate_key AND line.kept_as <> 'linked'
       ) END AS linked_lines
FROM judged own
WHERE kept_as <> 'linked' OR linked_lines > 0
