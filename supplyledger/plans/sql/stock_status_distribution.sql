-- Distinct facilities per month and stock status.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, stock_status,
       count(DISTINCT facility_id) AS facility_count
FROM mart_stock_status
WHERE stock_status IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
