-- Reporting rate per program and year of the period end over the five years before 2026-07-01.
SELECT program_name, CAST(year(period_end_date) AS VARCHAR) AS period_year,
       avg(CASE WHEN reporting_status = 'Reported' THEN 1.0 ELSE 0.0 END) AS reporting_rate
FROM mart_reporting_status
WHERE period_end_date >= DATE '2021-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 50000
