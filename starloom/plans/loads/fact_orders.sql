-- uses: order_candidates, dim_retailer_contact, dim_sales_staff
SELECT row_number() OVER (ORDER BY ORDER_TABLE_id, extracted_at) AS SK_ORDER_TABLE_id,
       TIMESTAMP '2025-03-02' AS "Timestamp", * EXCLUDE (extracted_at, fits),
       CASE WHEN o.RETAILER_CONTACT_id IS NOT NULL THEN (
           SELECT coalesce(max(c.SK_RETAILER_CONTACT_id), 0)
           FROM dim_retailer_contact c WHERE c.RETAILER_CONTACT_id = o.RETAILER_CONTACT_id
       ) END AS SK_RETAILER_CONTACT_id,
       CASE WHEN o.SALES_STAFF_id IS NOT NULL THEN (
           SELECT coalesce(max(s.SK_SALES_STAFF_id), 0)
           FROM dim_sales_staff s WHERE s.SALES_STAFF_id = o.SALES_STAFF_id
       ) END AS SK_SALES_STAFF_id
FROM order_candidates o
WHERE fits
