-- Tracer lines with zero stock on hand by product over the twelve months before 2026-07-01.
SELECT product_name, count_if(stock_on_hand = 0) AS stockout_line_count
FROM mart_tracer_stock_status
WHERE period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1
ORDER BY stockout_line_count DESC NULLS LAST, product_name NULLS FIRST
LIMIT 10000
