-- Reported obligations by timeliness over the twelve months before 2026-07-01, with shares.
SELECT report_timeliness, facility_count,
       CAST(facility_count AS DOUBLE) / CAST(sum(facility_count) OVER () AS DOUBLE) AS share
FROM (
    SELECT report_timeliness, count(facility_id) AS facility_count
    FROM mart_reporting_status
    WHERE reporting_status = 'Reported'
      AND period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
    GROUP BY 1
)
ORDER BY facility_count DESC NULLS LAST, report_timeliness NULLS FIRST
LIMIT 10000
