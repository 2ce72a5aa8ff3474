-- Average months of stock by month and district over all stock-status rows.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, zone_name,
       CAST(avg(months_of_stock) AS DOUBLE) AS avg_months_of_stock
FROM mart_stock_status
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
