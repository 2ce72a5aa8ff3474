-- Reported versus missed obligations per program over the twelve months before 2026-07-01.
SELECT program_name, reporting_status, count(*) AS obligation_count,
       count(*) / sum(count(*)) OVER (PARTITION BY program_name) AS share
FROM mart_reporting_status
WHERE period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
