-- Obligations without a submission.
SELECT facility_id, facility_code, facility_name, facility_active, facility_type_name, zone_name,
       parent_zone_name, program_name, program_code, period_name, period_start_date, period_end_date,
       reporting_status
FROM mart_reporting_status
WHERE reporting_status = 'Did not report'
