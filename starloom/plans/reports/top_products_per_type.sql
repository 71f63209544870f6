-- uses: dated_lines, current_product
WITH profits AS (
    SELECT product_type_code, year(order_day)::INT AS order_year, product_number,
           sum(quantity)::BIGINT AS units, sum(l.gross_profit) AS gross_profit
    FROM dated_lines l JOIN current_product USING (product_number)
    WHERE product_type_code IS NOT NULL AND l.gross_profit IS NOT NULL
    GROUP BY ALL
)
SELECT product_type_code, order_year,
       (row_number() OVER (PARTITION BY product_type_code, order_year
                           ORDER BY gross_profit DESC, product_number))::INT AS place,
       product_number, units, gross_profit
FROM profits
QUALIFY place <= 3
