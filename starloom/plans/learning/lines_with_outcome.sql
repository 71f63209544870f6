-- The lines that return_risk_scores learns from or scores, and whether each came back.
-- uses: dated_lines, current_returned_item
SELECT order_detail_code,
       EXISTS (FROM current_returned_item r WHERE r.order_detail_code = l.order_detail_code) AS returned,
       order_day >= DATE '2024-07-01' AS is_scored
FROM dated_lines l
