-- uses: dim_sales_staff
SELECT SK_SALES_STAFF_id, SALES_STAFF_id, MANAGER_id,
       CASE WHEN s.MANAGER_id IS NOT NULL THEN (
           SELECT coalesce(max(m.SK_SALES_STAFF_id), 0) FROM dim_sales_staff m WHERE m.SALES_STAFF_id = s.MANAGER_id
       ) END AS SK_MANAGER_id
FROM dim_sales_staff s
