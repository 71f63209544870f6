-- The surrogate key of each product's newest version.
-- uses: dim_product
SELECT PRODUCT_id, max(SK_PRODUCT_id) AS newest_key FROM dim_product GROUP BY PRODUCT_id
