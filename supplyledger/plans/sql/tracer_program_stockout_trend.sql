-- Monthly tracer stockout rate per program over the thirteen months before 2026-07-01.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, program_name,
       CAST(avg(combined_stockout) AS DOUBLE) AS stockout_rate
FROM mart_tracer_stock_status
WHERE period_end_date >= DATE '2025-06-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
