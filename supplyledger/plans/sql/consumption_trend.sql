-- Monthly adjusted consumption over the six months before 2026-07-01.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, sum(adjusted_consumption) AS adjusted_consumption_total
FROM mart_stock_status
WHERE period_end_date >= DATE '2026-01-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1
