-- Requisition counts per region, program and status, joining the directory on facility code.
SELECT coalesce(d.parent_zone_name, d.geographic_zone_name) AS region, s.program_name, s.status,
       count(*) AS requisition_count, count(*) FILTER (WHERE s.emergency) AS emergency_count
FROM mart_requisition_summary s
LEFT JOIN mart_facility_directory d ON d.facility_code = s.facility_code
GROUP BY ALL
