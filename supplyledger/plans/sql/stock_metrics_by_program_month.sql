-- Named stock metrics per program and month.
SELECT program_name, CAST(date_trunc('month', period_end_date) AS DATE) AS month, count(*) AS count,
       sum(combined_stockout) AS stockout_count, avg(combined_stockout) AS stockout_rate,
       avg(total_stockout_days) AS avg_stockout_days, sum(total_consumed_quantity) AS consumption,
       sum(adjusted_consumption) AS adjusted_consumption_total
FROM mart_stock_status GROUP BY 1, 2
