-- Every obligation of an active, enabled facility and known program, with its first submission.
SELECT c.facility_id, c.facility_code, c.facility_name, c.facility_active, c.facility_type_name,
       c.geographic_zone_name AS zone_name, c.parent_zone_name, p.name AS program_name, p.code AS program_code,
       pp.name AS period_name, pp.start_date AS period_start_date, pp.end_date AS period_end_date,
       CASE WHEN s.facility_id IS NOT NULL THEN 'Reported' ELSE 'Did not report' END AS reporting_status,
       s.submitted_date,
       CAST((day(s.submitted_date) - 1) // 7 + 1 AS INTEGER) AS submitted_week_of_month,
       CASE WHEN s.submitted_date IS NULL THEN NULL
            WHEN day(s.submitted_date) <= 15 THEN 'Before 15th'
            WHEN day(s.submitted_date) <= 20 THEN 'Between 16th - 20th'
            ELSE 'After 20th' END AS report_timeliness
FROM reporting_obligations o
JOIN facility_chain c ON c.facility_id = o.facility_id AND c.facility_active AND c.facility_enabled
JOIN stg_programs p ON p.id = o.program_id
LEFT JOIN stg_processing_periods pp ON pp.id = o.processing_period_id
LEFT JOIN first_submission s
  ON s.facility_id = o.facility_id AND s.program_id = o.program_id AND s.processing_period_id = o.processing_period_id
