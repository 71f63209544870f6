-- The measures by which retailer_segments clusters.
-- uses: dated_lines, site_owners
SELECT retailer_code, count(DISTINCT order_number) AS order_count, sum(revenue) AS revenue,
       (DATE '2025-01-01' - max(order_day))::INT AS idle_days
FROM dated_lines JOIN site_owners USING (retailer_site_code)
GROUP BY retailer_code
