-- Monthly stockout rate.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, avg(combined_stockout) AS stockout_rate
FROM mart_stock_status GROUP BY 1
