-- The current lines of orders that have a real date.
-- uses: valued_lines, orders_with_day
SELECT l.*, o.* EXCLUDE (order_number, extracted_at)
FROM valued_lines l JOIN orders_with_day o USING (order_number)
WHERE order_day IS NOT NULL
