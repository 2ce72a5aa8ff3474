-- Distinct facilities expected to report per district, period and program.
SELECT zone_name, period_name, program_name, count(DISTINCT facility_id) AS facility_count
FROM mart_reporting_status GROUP BY 1, 2, 3
