-- uses: stage_inventory_csv, monthly_units
WITH stock AS (
    SELECT product_number, make_date(inventory_year, inventory_month, 1) AS stock_month,
           max(inventory_count) AS inventory_count
    FROM stage_inventory_csv
    WHERE product_number IS NOT NULL AND inventory_count IS NOT NULL
      AND inventory_year BETWEEN 1 AND 9999 AND inventory_month BETWEEN 1 AND 12
    GROUP BY 1, 2
)
SELECT k.product_number, stock_month, inventory_count, coalesce(sum(units), 0)::BIGINT AS recent_units,
       CASE WHEN recent_units > 0 THEN 3 * inventory_count::DOUBLE / recent_units END AS months_of_cover
FROM stock k
LEFT JOIN monthly_units s
       ON s.product_number = k.product_number AND date_diff('month', s.month, stock_month) BETWEEN 0 AND 2
GROUP BY k.product_number, stock_month, inventory_count
