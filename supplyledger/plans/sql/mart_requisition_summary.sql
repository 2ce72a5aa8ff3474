-- One row per requisition with facility, zone and program names.
SELECT r.id AS requisition_id, r.status, r.emergency, r.created_date, r.modified_date,
       c.facility_code, c.facility_name, c.geographic_zone_name, p.code AS program_code, p.name AS program_name
FROM stg_requisitions r
LEFT JOIN facility_chain c ON c.facility_id = r.facility_id
LEFT JOIN stg_programs p ON p.id = r.program_id
