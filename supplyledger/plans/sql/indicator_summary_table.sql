-- Reporting rate by period and program over the twelve months before 2026-07-01, one row per cell.
SELECT period_name, program_name,
       avg(CASE WHEN reporting_status = 'Reported' THEN 1.0 ELSE 0.0 END) AS reporting_rate
FROM mart_reporting_status
WHERE period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
