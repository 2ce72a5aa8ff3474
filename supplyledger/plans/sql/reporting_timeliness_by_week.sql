-- Reported obligations by month of the period end and week of submission.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, submitted_week_of_month,
       count(facility_id) AS facility_count
FROM mart_reporting_status
WHERE reporting_status = 'Reported'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
