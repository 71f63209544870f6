-- The order line rows whose amounts fit the warehouse's money type.
SELECT extracted_at, order_detail_code AS ORDER_DETAIL_id, order_number AS ORDER_TABLE_id,
       product_number AS PRODUCT_id, quantity AS QUANTITY_number,
       try_cast(unit_cost AS DECIMAL(19, 4)) AS UNIT_COST_money,
       try_cast(unit_price AS DECIMAL(19, 4)) AS UNIT_PRICE_money,
       try_cast(unit_sale_price AS DECIMAL(19, 4)) AS UNIT_SALE_PRICE_money
FROM order_details
WHERE (greatest(abs(unit_cost), abs(unit_price), abs(unit_sale_price)) >= 1000000000000000) IS NOT TRUE
