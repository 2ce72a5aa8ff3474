-- Monthly tracer stockout rate by product: the thousand highest.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, product_name,
       CAST(avg(combined_stockout) AS DOUBLE) AS stockout_rate
FROM mart_tracer_stock_status
GROUP BY 1, 2
ORDER BY stockout_rate DESC NULLS LAST, month NULLS FIRST, product_name NULLS FIRST
LIMIT 1000
