-- Units sold per product and month.
-- uses: dated_lines
SELECT product_number, date_trunc('month', order_day)::DATE AS month, coalesce(sum(quantity), 0) AS units
FROM dated_lines
GROUP BY ALL
