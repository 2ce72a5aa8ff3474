-- Monthly reporting rate by program over all obligations.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, program_name,
       avg(CASE WHEN reporting_status = 'Reported' THEN 1.0 ELSE 0.0 END) AS reporting_rate
FROM mart_reporting_status
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
