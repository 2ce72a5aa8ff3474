-- Obligations by reporting status with shares.
SELECT reporting_status, count(facility_id) AS facility_count,
       count(facility_id) / sum(count(facility_id)) OVER () AS share
FROM mart_reporting_status GROUP BY 1
