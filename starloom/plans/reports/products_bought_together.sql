-- uses: current_order_details
WITH contents AS (
    SELECT order_number, product_number, count(*) OVER (PARTITION BY product_number) AS product_orders
    FROM (SELECT DISTINCT order_number, product_number FROM current_order_details
          WHERE order_number IS NOT NULL AND product_number IS NOT NULL)
), pairs AS (
    SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS pair_orders,
           a.product_orders AS orders_a, b.product_orders AS orders_b
    FROM contents a JOIN contents b ON a.order_number = b.order_number AND a.product_number < b.product_number
    GROUP BY ALL
)
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT order_number) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 5
