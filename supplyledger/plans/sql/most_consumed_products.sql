-- Adjusted consumption by product in June 2026, the month before the reporting date.
SELECT product_name, product_code, CAST(sum(adjusted_consumption) AS BIGINT) AS adjusted_consumption_total
FROM mart_stock_status
WHERE period_end_date >= DATE '2026-06-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY adjusted_consumption_total DESC NULLS LAST, product_name NULLS FIRST, product_code NULLS FIRST
LIMIT 10000
