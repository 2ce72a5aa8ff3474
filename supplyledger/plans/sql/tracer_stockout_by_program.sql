-- Monthly tracer stockout rate by health programme.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, health_program, avg(combined_stockout) AS stockout_rate
FROM mart_tracer_stock_status GROUP BY 1, 2
