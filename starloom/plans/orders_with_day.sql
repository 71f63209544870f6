-- The current orders with their date as a day, where it is a real one.
-- uses: current_order_header
SELECT *,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS DATE) END AS order_day
FROM current_order_header
