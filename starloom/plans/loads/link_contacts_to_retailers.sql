-- uses: dim_retailer_contact, dim_retailer
SELECT SK_RETAILER_CONTACT_id, RETAILER_CONTACT_id, RETAILER_id,
       CASE WHEN c.RETAILER_id IS NOT NULL THEN (
           SELECT coalesce(max(r.SK_RETAILER_id), 0) FROM dim_retailer r WHERE r.RETAILER_id = c.RETAILER_id
       ) END AS SK_RETAILER_id
FROM dim_retailer_contact c
