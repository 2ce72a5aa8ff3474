-- Missed reports by facility, program, period and district.
SELECT facility_name, program_name, period_name, zone_name, count(reporting_status) AS missed_count
FROM mart_non_reporting_facilities
GROUP BY 1, 2, 3, 4
ORDER BY missed_count DESC NULLS LAST, facility_name NULLS FIRST, program_name NULLS FIRST,
         period_name NULLS FIRST, zone_name NULLS FIRST
LIMIT 50000
