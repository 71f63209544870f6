-- uses: valued_lines, current_order_header, site_owners
WITH retailers AS (
    SELECT retailer_code, count(DISTINCT order_number) AS order_count, sum(revenue) AS revenue
    FROM valued_lines JOIN current_order_header USING (order_number) JOIN site_owners USING (retailer_site_code)
    GROUP BY retailer_code
)
SELECT retailer_code, row_number() OVER ranking AS place, order_count, revenue,
       sum(revenue) OVER ranking AS running_revenue,
       CASE WHEN sum(revenue) OVER () > 0
            THEN running_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS running_share
FROM retailers
WINDOW ranking AS (ORDER BY revenue DESC, retailer_code)
