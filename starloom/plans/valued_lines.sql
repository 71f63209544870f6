-- The current order lines with their revenue and gross profit.
-- uses: current_order_details
SELECT *,
       coalesce(quantity * unit_sale_price::DECIMAL(28, 2), 0)::DECIMAL(38, 2) AS revenue,
       (quantity * (unit_sale_price::DECIMAL(27, 2) - unit_cost))::DECIMAL(38, 2) AS gross_profit
FROM current_order_details
