-- uses: export_to_database, dim_sales_staff, newest_product_keys
SELECT t.*,
       CASE WHEN t.SALES_STAFF_id IS NOT NULL THEN (
           SELECT coalesce(max(s.SK_SALES_STAFF_id), 0)
           FROM dim_sales_staff s WHERE s.SALES_STAFF_id = t.SALES_STAFF_id
       ) END AS SK_SALES_STAFF_id,
       CASE WHEN t.PRODUCT_id IS NOT NULL THEN coalesce(newest_key, 0) END AS SK_PRODUCT_id
FROM export_to_database t LEFT JOIN newest_product_keys USING (PRODUCT_id)
