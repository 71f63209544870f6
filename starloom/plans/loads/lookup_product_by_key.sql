-- uses: dim_product
SELECT * FROM dim_product WHERE PRODUCT_id = 8
